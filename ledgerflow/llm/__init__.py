"""Operators that prepare text corpora: encoding, cleaning, deduplication, packing, archives."""
