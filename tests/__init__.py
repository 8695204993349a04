"""Library tests. `plain` holds brute-force reference implementations, and `support` builds and compares tables."""
