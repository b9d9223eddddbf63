"""ledgerflow: Ethereum contract-event logs on Spark, from collection to decoded transfers.

Sub-packages:

- ``sources``: table readers, message parsing, subscription frames and webhook requests.
- ``functions``: hex and 256-bit codecs, exact big-integer sums, SQL functions.
- ``operators``: DataFrame-in, DataFrame-out steps (normalise, validate,
  deduplicate, decode, filter, analytics, graphs, sketches).
- ``plans``: whole jobs over the tables, the append-only stored table and its loader.
- ``streaming``: the same jobs as Structured Streaming queries.
"""
