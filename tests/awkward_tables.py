"""Generate small landing tables dominated by ties, boundary values, nulls and malformed values.

All content, including the deliberately malformed JSON, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from pyspark.sql.types import StructType

from opsloom.functions.times import epoch_millis
from opsloom.sources.landing import SCHEMAS
from tests.support import append_landed_rows

# Month boundaries, the two cutoffs, and the DST transitions in New York and Sydney.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 4, 6, 16),
    datetime(2024, 4, 15),
    datetime(2024, 4, 17, 3),
    datetime(2024, 5, 1),
    datetime(2024, 5, 10),
]
OFFSETS = [0, 0, 1, 599, 600, 601, 1200, 3600, 3601, 7200, 21_600, 86_400, 86_401]
NUMBERS = [
    "0",
    "10",
    "12.5",
    "30",
    "359",
    "359.999",
    "360",
    "900",
    "-4",
    "+7",
    " 8 ",
    "1e2",
    ".5",
]
NON_NUMBERS = [
    None,
    "",
    "No Data",
    "NO DATA",
    "Infinity",
    "NaN",
    "1e999",
    "1d",
    "0x1p3",
    "5\n",
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain ",
    "é",
    "café\nbar",
    "a" * 190,
    "😀" + "b" * 190,
    "c" * 3001,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-04-01",
    "2024-04-01T10:00:00",
    " 2024-04-01 10:00:00",
    "2024-04-01 24:00:00",
    "2024-4-1 10:00:00",
    "31-04-2024 10:00:00",
    "01-04-2024 10:00:00\n",
]
TIMESTAMP_SUFFIXES = [
    ".9999995+11:00",
    ".9999994+10:00",
    ".0000004-03:00",
    "",
    "Z",
    ".5Z",
    "+10:00",
]
SOURCES = [
    "HostStatus",
    "hoststatus",
    "Ping",
    "PING",
    "snmp64_If-",
    "snmpIf-",
    "PingRemote",
    None,
]
METRICS = ["average", "Average", "PingLossPercent", "InOctets", "OutOctets", None]
METRICS += ["InUtilizationPercent", "OutUtilizationPercent", "average"]
TASK_KEYS = [f"t{number}" for number in range(40)]
USER_KEYS = [f"u{number}" for number in range(25)]
INVALID_KEYS = [None, "", "T1", "k" * 191]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    generator = _EdgeCaseGenerator(seed)
    for name in SCHEMAS:
        append_landed_rows(folder, name, getattr(generator, name)())
    return str(folder)


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases, rate=0.1):
        return self.choice(edge_cases) if self.random() < rate else default

    def moment(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice([-1, 1]) * self.choice(OFFSETS)
        )

    def devices(self):
        def make_properties(name, values):
            entries = [
                {
                    "name": self.mostly(name, ["other", None]),
                    "value": self.choice(values),
                }
                for _ in range(self.randint(1, 3))
            ]
            return self.mostly(entries, [None, [], [None, *entries]], 0.2)

        return [
            {
                "device_id": device_id,
                "name": self.choice([None, "", "r1", "R1", f"r{device_id}", "n" * 200]),
                "display_name": self.choice(
                    [None, "", "shared", f"d{device_id}", f"d{device_id}"]
                ),
                "system_properties": make_properties(
                    "system.staticgroups", ["Network/WAN", "Lab"]
                ),
                "inherited_properties": make_properties(
                    "cmdb.customer_code", ["CUS999", "c2", None]
                ),
            }
            for device_id in range(1, 25)
        ]

    def datasources(self):
        return [
            {
                "datasource_id": datasource_id,
                "device_id": self.randrange(9),
                "datasource_name": name,
            }
            for datasource_id, name in enumerate(SOURCES * 3)
        ]

    def instances(self):
        return [
            {
                "instance_id": instance_id,
                "device_id": self.randrange(7),
                "datasource_id": self.randrange(2, 26),
            }
            for instance_id in range(1, 40)
        ]

    def sample_pages(self):
        def make_sample_time():
            random_day = BASE_TIMESTAMPS[0] + timedelta(days=self.randrange(70))
            time_ms = epoch_millis(self.mostly(self.moment(), [random_day], 0.4))
            return self.mostly(time_ms + self.choice([0, 0, -1, 999]), [None], 0.03)

        def make_cells():
            row = [self.mostly(self.choice(NUMBERS), NON_NUMBERS, 0.2) for _ in METRICS]
            return self.mostly(row, [None, [], row[:1]])

        cursors = [None, "", "a", "b", "c", "d", "e", "f"]
        return [
            {
                "page_id": page_id,
                "device_id": self.randrange(9),
                "instance_id": self.mostly(
                    self.randrange(36), [1, 2, 3, 50 + page_id], 0.2
                ),
                "fetched_at": self.moment(),
                "page_params": self.choice(cursors),
                "next_page_params": self.choice(cursors),
                "datapoints": self.mostly(self.sample(METRICS, 8), [None, []]),
                "times": self.mostly(
                    [make_sample_time() for _ in range(12)], [None, []]
                ),
                "cells": self.mostly(
                    [make_cells() for _ in range(self.choice([10, 12, 13]))], [None]
                ),
            }
            for page_id in range(500)
        ]

    def alerts(self):
        rows = [
            {
                "alert_id": alert_id,
                "device_id": self.mostly(self.randrange(9), [1], 0.4),
                "ts": self.moment()
                + timedelta(microseconds=self.choice([0, 0, 1, -500_000])),
                "severity": self.choice(
                    ["warn", "error", "critical", "CRITICAL", " warn", None]
                ),
            }
            for alert_id in range(400)
        ]
        return rows + self.sample(rows, 60)

    def pair(self, value, display_value=None):
        complete_pair = {
            "value": value,
            "display_value": value if display_value is None else display_value,
        }
        return self.mostly(
            complete_pair, [None, {"value": None, "display_value": display_value}], 0.04
        )

    def time_pair(self, timestamp=None):
        timestamp = timestamp or self.moment()
        display_value = self.mostly(
            f"{timestamp:%d-%m-%Y %H:%M:%S}", INVALID_TIMESTAMPS
        )
        return self.pair(self.mostly(str(timestamp), INVALID_TIMESTAMPS), display_value)

    def record(self, field_names, keys, polled_at, choices):
        def make_field(name):
            if name.endswith(("_on", "_at", "_time")):
                return self.time_pair()
            return self.pair(*self.choices(choices.get(name, TEXTS), k=2))

        return {name: make_field(name) for name in field_names} | {
            "sys_id": self.pair(self.mostly(self.choice(keys), INVALID_KEYS)),
            "sys_updated_on": self.time_pair(
                polled_at - timedelta(seconds=self.choice(OFFSETS))
            ),
        }

    def deliveries(self, table, keys, **choices):
        field_names = StructType.fromDDL(SCHEMAS[table]).names[2:]
        return [
            {
                "delivery_id": delivery_id,
                "polled_at": polled_at,
                **self.record(field_names, keys, polled_at, choices),
            }
            for delivery_id, polled_at in enumerate(self.moment() for _ in range(400))
        ]

    def task_records(self):
        return self.deliveries(
            "task_records",
            [*TASK_KEYS, *["t0"] * 30, *[f"lone{number}" for number in range(40)]],
            state=["1", "2", "3", "7", "7", "7", ""],
            priority=["1", "3", "", "high"],
            assignment_group=["Desk", "Desk", "desk", "Field", ""],
            assigned_to=[*USER_KEYS[:6], "", "nobody"],
            cmdb_ci=["shared", "", *[f"d{number}" for number in range(9)]],
            parent=[*TASK_KEYS, "", "", "", "gone"],
        )

    def sla_records(self):
        return self.deliveries(
            "sla_records",
            [f"s{number}" for number in range(90)],
            task=[*TASK_KEYS[:8], "", "gone"],
            sla=["P1", "P2", "", "x" * 191],
            stage=["in_progress", "completed", "completed", "IN_PROGRESS", ""],
            has_breached=["true", "true", "false", "false", "TRUE", ""],
            percentage=NUMBERS * 2 + NON_NUMBERS,
        )

    def user(self, run_at):
        field_names = [
            "user_name",
            "name",
            "active",
            "manager",
            "u_site",
            "last_login_time",
        ]
        choices = {"active": ["true", "false"], "manager": [*USER_KEYS, "", "gone"]}
        record = self.record(self.sample(field_names, 5), USER_KEYS, run_at, choices)
        return self.mostly(record, [None, "text", {}, record | {"department": "bare"}])

    def extracted(self, entity):
        link = {
            "link": self.choice(["", "x"]),
            "value": self.choice(["u1", "u1", 'é\n"q"']),
        }
        owner = self.mostly(link, ["", "someone", None, {}], 0.4)
        nested_value = self.mostly(
            {"a": {"b": {"c": {"d": {"e": "deep"}}}}}, ["flat", None]
        )
        if entity == "asset":
            manufacturer = {"name": "m", "country": self.choice(["", "AU"])}
            fields = {
                "asset_tag": "A",
                "cost": None,
                "install_status": "",
                "owned_by": owner,
            }
            fields["model"] = {"name": "n", "maker": manufacturer}
        else:
            geo = {"zone": "Z", "grid": self.choice(["", "G"])}
            fields = {
                "caller": owner,
                "location": self.mostly({"name": "l", "geo": geo}, [None]),
            }
            fields |= {
                "tags": self.choice([[], ["b", "a"], ["b", "a"], None]),
                'odd "na.me"': nested_value,
            }
        key = self.mostly(f"k{self.randrange(9)}", [None, ""])
        return {"sys_id": key, "sys_created_on": "2024-01-01 00:00:00", **fields}

    def plain(self, entity):
        field_names = {
            "network_report": ["name"],
            "sla": ["task_id", "start_time", "end_time", "status"],
            "task": ["sys_id", "number", "state", "opened_at"],
        }[entity]
        record = {
            name: self.choice([*TEXTS[:7], 5, True, ["x"]]) for name in field_names
        }
        if entity == "network_report":
            record["id"] = self.mostly(
                self.randrange(9), [None, "7", 1.5, 2**63, 2**63 - 1], 0.2
            )
            record["data"] = self.choice(
                [None, "", "text", [1, 2.5], {"b": {"c": None}, "a": []}]
            )
        return self.mostly(
            record, [{name: record[name] for name in field_names[1:]}, None], 0.08
        )

    def attempts(self, body, lost=0.03):
        text = json.dumps(body)
        failures = [
            (200, text[:-1]),
            (200, text + "]"),
            (200, f"{text},{text}"),
            (200, None),
        ]
        failures += [
            (500, text),
            (None, None),
            (200, "<html>"),
            (200, '{"result": {}}'),
            (200, ""),
        ]
        responses = self.choices(failures, k=self.choice([0, 0, 1, 2]))
        responses += [(200, text)] * self.mostly(self.choice([1, 1, 2]), [0], lost)
        return self.sample(responses, len(responses))

    def scan(self, make_record):
        n_pages = self.choice([0, 1, 2, 2, 3])
        for page in range(n_pages + self.choice([1, 2])):
            if page == n_pages:
                responses = self.choice(
                    [self.attempts({"result": []}), [(404, "gone")]]
                )
            else:
                responses = self.attempts({"result": [make_record() for _ in range(4)]})
                responses += self.mostly(
                    [], [self.attempts({"result": [make_record()]})]
                )
            yield from ((page * 4, 4, *response) for response in responses)

    def api_pages(self):
        scans = []
        for run_at in {self.moment(): None for _ in range(14)}:
            for _ in range(2):
                scans.append(
                    (
                        "poll",
                        "sys_user",
                        run_at,
                        [*self.scan(lambda: self.user(run_at))],
                    )
                )
                for entity in ("incident", "asset", "odd/../na me+é"):
                    pages = [*self.scan(lambda: self.extracted(entity))]
                    scans.append(("snapshot", entity, run_at, pages))
                for entity in ("network_report", "sla", "task"):
                    responses = self.attempts(
                        [self.plain(entity) for _ in range(3)], lost=0.1
                    )
                    scans.append(
                        (
                            "plain",
                            entity,
                            run_at,
                            [(0, 0, *response) for response in responses],
                        )
                    )
            listing_responses = self.attempts(
                {"data": {"items": [{"id": 7, "name": None}]}}
            )
            scans.append(
                (
                    "listing",
                    "device",
                    run_at,
                    [(0, 25, *response) for response in listing_responses],
                )
            )
        field_names = StructType.fromDDL(SCHEMAS["api_pages"]).names
        page_ids = count(1)
        return [
            dict(
                zip(
                    field_names, (next(page_ids), scan_index % 16, *run_metadata, *page)
                )
            )
            for scan_index, (*run_metadata, pages) in enumerate(scans)
            for page in pages
        ]

    def versions(self, key, companies, **choices):
        def make_change_time():
            timestamp = self.choice(BASE_TIMESTAMPS[1:]) - timedelta(
                seconds=self.choice([0, 1])
            )
            return self.mostly(
                timestamp.isoformat() + self.choice(TIMESTAMP_SUFFIXES),
                INVALID_TIMESTAMPS,
            )

        def make_load_time():
            timestamp = self.choice(BASE_TIMESTAMPS[3:6])
            return self.mostly(
                self.choice([f"{timestamp}.000", f"{timestamp.isoformat()}Z"]),
                INVALID_TIMESTAMPS,
            )

        edge_case_keys = [None, "", "n1 ", "N1", "n0", "n0"]
        rows = [
            {
                key: self.mostly(f"n{self.randrange(30)}", edge_case_keys, 0.3),
                "company": f"company{self.randint(1, companies)}",
                "system_modified_at": make_change_time(),
                "adf_run_time": make_load_time(),
            }
            for _ in range(300)
        ]
        rows = [
            row | {name: self.choice(values) for name, values in choices.items()}
            for row in rows + self.sample(rows, 90)
        ]
        return rows + self.sample(rows, 40)

    def account_versions(self):
        field_names = StructType.fromDDL(SCHEMAS["account_versions"]).names[2:7]
        return self.versions(
            "account_no", 5, **dict.fromkeys(field_names, [*TEXTS[:6], *["plain"] * 5])
        )

    def job_card_versions(self):
        customers = [None, "", " ", *[f"c{number}" for number in range(8)]] * 30
        customers += [f"rare{number}" for number in range(400)]
        codes = [None, " ", "E1", "e1", "D1", "both", "stray"]
        return self.versions(
            "job_no",
            3,
            description=TEXTS[:4],
            bill_to_customer_no=customers,
            sell_to_customer_no=customers,
            global_dimension_1_code=codes,
            global_dimension_2_code=codes,
            status=["Open", "Completed", "open", "", " ", None],
            creation_date=["2024-01-01", " "],
            ending_date=["0001-01-01", ""],
        )

    def key_registry(self):
        prefixed_sources = [
            f"{p}_{s}" for p in ("bc", "Company2") for s in ("gl_entries", "job_card")
        ]
        registry_specs = {
            "account": (
                "n",
                35,
                [f"company{number}_accounts" for number in range(1, 6)],
            ),
            "job": ("n", 35, [*prefixed_sources, "bc_customer"]),
            "customer": (
                "c",
                30,
                [*prefixed_sources, "bc_customer", "Company2_customer"],
            ),
        }
        entries = [
            {
                "key_no": self.mostly(
                    f"{key_prefix}{self.randrange(n_keys)}", [None, "", "n1 "]
                ),
                "registry": registry,
                "source": self.mostly(
                    self.choice(sources), [None, "company2_job_card"]
                ),
                "task_guid": self.choice([None, "g1", "g2"]),
            }
            for registry, (key_prefix, n_keys, sources) in [*registry_specs.items()]
            * 80
        ]
        return entries + self.sample(entries, 20)

    def dimension_codes(self):
        entries = [
            ("E1", "ENTITY"),
            ("E1", "ENTITY"),
            ("D1", "DIVISION"),
            ("e1", "entity"),
        ]
        entries += [
            ("both", "ENTITY"),
            ("both", "DIVISION"),
            ("stray", None),
            (None, "ENTITY"),
        ]
        return [
            {"code": code, "dimension_code": dimension} for code, dimension in entries
        ]
