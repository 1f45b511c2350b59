"""DataFrame-to-DataFrame steps of the vote, rating and ranking stages."""
