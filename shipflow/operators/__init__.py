"""DataFrame-to-DataFrame operators over shipment events, messages and records.

Each operator takes a DataFrame and returns a DataFrame, so they chain with
``DataFrame.transform`` and leave physical planning to Catalyst.
"""
