"""Network monitoring: availability, outages, latency, bandwidth and the monthly report.

Most functions take `pages`, the landed time-series pages, and `sources`, the result of
`inventory.get_instance_sources`, which maps each instance to its device and data source.
"""
