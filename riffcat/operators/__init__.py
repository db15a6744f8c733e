"""DataFrame operators: roll-ups, matching, albums, tracks, words, sampling, checks."""
