"""Sync configuration for each service-desk entity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from opsloom.functions.text import LONG_TEXT_LENGTH, SHORT_TEXT_LENGTH
from opsloom.functions.times import SYDNEY
from opsloom.servicedesk.records import CREATED, KEY, UPDATED


@dataclass(frozen=True)
class Entity:
    """Settings for syncing an entity to its table. Field names are case-insensitive.

    A poll keeps records updated within `look_back` or matching the `(field, value)` condition in
    `always_when`. Each of `time_fields` also gets a local time column in `zone`, and each of
    `date_fields` gets a date column parsed from its display value. An empty `fields` selects all
    fields. During schema discovery, `leading_fields` come first and get columns even if no record
    contains them yet.
    """

    name: str
    look_back: timedelta
    time_fields: Sequence[str] = (CREATED, UPDATED)
    long_text_fields: Sequence[str] = ()
    date_fields: Sequence[str] = ()
    fields: Sequence[str] = ()
    leading_fields: Sequence[str] = ()
    always_when: tuple[str, str] | None = None
    key: str = KEY
    zone: str = SYDNEY

    def text_limit(self, field: str) -> int:
        """Return the maximum length for the value and display value of `field`."""
        is_long = field.lower() in {name.lower() for name in self.long_text_fields}
        return LONG_TEXT_LENGTH if is_long else SHORT_TEXT_LENGTH

    @property
    def required_fields(self) -> list[str]:
        """Fields included in the schema even if no record contains them."""
        filter_fields = self.always_when[:1] if self.always_when else ()
        configured_fields = [
            *self.leading_fields,
            *self.fields,
            *self.time_fields,
            *self.date_fields,
        ]
        return [*configured_fields, *filter_fields, UPDATED, self.key]

    @property
    def lookup_columns(self) -> list[str]:
        """Value and display value columns of requested fields, excluding the key and long text.

        The update time comes first, which also clusters rows that are likely to change again.
        """
        requested = dict.fromkeys([*self.time_fields, *self.fields])
        short_fields = [
            f
            for f in requested
            if f != self.key and self.text_limit(f) == SHORT_TEXT_LENGTH
        ]
        short_fields.sort(key=lambda field: field != UPDATED)
        return [
            f"{field}_{suffix}"
            for suffix in ("value", "display_value")
            for field in short_fields
        ]


# The three synced entities, with their lookback windows, time fields and long-text fields.
TASKS = Entity(
    "task",
    look_back=timedelta(hours=1),
    time_fields=(CREATED, UPDATED, "opened_at", "closed_at"),
    long_text_fields=(
        "description",
        "comments",
        "work_notes",
        "comments_and_work_notes",
        "u_shared_work_notes",
        "close_notes",
        "approval_history",
    ),
)
TASK_SLAS = Entity(
    "task_sla",
    look_back=timedelta(hours=2),
    time_fields=(CREATED, UPDATED, "planned_end_time"),
    always_when=("stage", "in_progress"),
)
USERS = Entity(
    "sys_user",
    look_back=timedelta(hours=2),
    time_fields=(CREATED, UPDATED, "last_login_time"),
    leading_fields=(
        "user_name",
        "name",
        "active",
        "department",
        "manager",
        "u_site",
        "last_login_time",
    ),
)
