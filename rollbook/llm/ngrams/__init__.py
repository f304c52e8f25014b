"""A word n-gram language model stored in compressed tries, for scoring text likelihood."""
