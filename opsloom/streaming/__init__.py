"""Streaming jobs that incrementally update warehouse tables.

These jobs accept arbitrarily late data, so a watermark cannot bound a state store. State is stored
in tables instead, and each micro-batch writes only its changes. Time-based state is partitioned by
day, and a batch reads only the partitions it can affect. Each job returns its running query;
see `runner.start`.
"""
