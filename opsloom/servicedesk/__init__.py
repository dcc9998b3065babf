"""Sync and reporting for service-desk tasks, SLA timers and users.

Each record field is a pair: a struct of its stored `value` and its `display_value`. A delivery is
one polled copy of a record. Records are polled repeatedly, so one `sys_id` has many deliveries.
"""
