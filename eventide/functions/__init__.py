"""Column-expression helpers: tokenising, binary codecs, IPv4 text, JSON."""
