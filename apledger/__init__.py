"""apledger: accounts-payable analytics on Apache Spark.

Landed invoice, supplier and general-ledger files are staged incrementally
with Structured Streaming, refined through bronze, silver and gold tables,
and reported on with DataFrame jobs.  Every transform is a lazy
``DataFrame -> DataFrame`` function; I/O stays at the edges.
"""

__all__ = ["feeds", "session"]
