"""Builder for small source datasets. All names, logins and addresses in the tests are synthetic."""

import os
import time
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linewatch.network import Kind
from linewatch.operators.sessions import HUAWEI_WALKS
from linewatch.sources.telemetry import SCHEMAS

START = datetime(2025, 3, 8)
START_CLOCK = 1_741_392_000
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def add_file(source_dir: str | Path, table: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet file to a table, with the latest modification time so that streams read it last."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".unfinished"
    pq.write_table(arrow_table(SCHEMAS[table], rows), temp_path)
    os.utime(temp_path, (time.time() + file_index, time.time() + file_index))
    temp_path.rename(table_dir / f"part-{file_index:04d}.parquet")


def add_corrupt_file(directory: Path) -> None:
    """Add a deliberately invalid Parquet file so that any job reading the directory fails."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / "broken.parquet").write_text("broken")


class Network:
    """Test data builder that accumulates rows for every source table."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {name: [] for name in SCHEMAS}

    def write(self, source_dir: str | Path, without: Iterable[str] = ()) -> str:
        """Append the rows to the tables in `source_dir`, captures last. Tables in `without` get an empty file."""
        for table in sorted(self.rows, key=lambda name: name == "captures"):
            add_file(source_dir, table, [] if table in without else self.rows[table])
        return str(source_dir)

    def capture(self, device, ts, kind, target="", ok=True, landed=None) -> None:
        self.rows["captures"].append(
            (device, ts, kind, target, ok, landed or ts + timedelta(seconds=5))
        )

    def text(self, device, ts, kind, lines, target="", **kwargs) -> None:
        self.capture(device, ts, kind, target, **kwargs)
        self.rows["capture_lines"] += [
            (device, ts, kind, target, i, line) for i, line in enumerate(lines, 1)
        ]

    def walk(self, device, ts, target, entries: Iterable[tuple], **kwargs) -> None:
        """Add a raw-text SNMP walk capture from (index, text) pairs."""
        lines = [
            (
                f'.{target}.{index} = STRING: "{text}"'
                if text
                else f'.{target}.{index} = ""'
            )
            for index, text in entries
        ]
        self.text(device, ts, Kind.SNMP_WALK, lines, target, **kwargs)

    def values(self, device, ts, target, varbinds: Iterable[tuple], **kwargs) -> None:
        """Add an SNMP capture from decoded (index, type, value) varbinds."""
        self.capture(device, ts, Kind.SNMP_VALUES, target, **kwargs)
        self.rows["varbinds"] += [
            (device, ts, target, i, f"{target}.{index}", kind, value)
            for i, (index, kind, value) in enumerate(varbinds, 1)
        ]

    def peer_walk(
        self, device, ts, target, states: dict[str, str | None], kind="INTEGER", ok=True
    ) -> None:
        """Add an SNMP walk of BGP peer states, keyed by the OID arcs that encode each peer's address."""
        self.rows["bgp_captures"].append((device, ts, Kind.SNMP_VALUES, target, ok, ts))
        self.rows["bgp_varbinds"] += [
            (device, ts, target, i, f"{target}.{arcs}", kind, states[arcs])
            for i, arcs in enumerate(states, 1)
        ]

    def huawei_poll(self, device, ts, logins: dict[int, str], **kwargs) -> None:
        fields = {
            "ip_address": "192.0.2.{index}",
            "vlan": "100",
            "connection_time": "7200",
            "login": "{login}",
        }
        for name, oid in HUAWEI_WALKS.items():
            varbinds = [
                (index, "STRING", fields[name].format(index=index, login=login))
                for index, login in logins.items()
            ]
            self.values(device, ts, oid, varbinds, **kwargs)

    def mikrotik_poll(self, device, ts, logins: Iterable[str], **kwargs) -> None:
        lines = [
            f" {i} DR name=<pppoe-{login}> interface=vlan100 uptime=2h mtu=1480"
            for i, login in enumerate(logins)
        ]
        self.text(device, ts, Kind.PPPOE_TERSE, lines, **kwargs)

    def item(self, host: str, name: str, samples: Iterable[tuple[int, int]]) -> int:
        """Add a metric item with (seconds since START, value) samples and return its ID."""
        host_ids = {hostname: hostid for hostid, hostname in self.rows["hosts"]}
        if host not in host_ids:
            host_ids[host] = len(self.rows["hosts"]) + 1
            self.rows["hosts"].append((host_ids[host], host))
        itemid = len(self.rows["metric_items"]) + 1
        self.rows["metric_items"].append((itemid, host_ids[host], name))
        self.rows["metric_history"] += [
            (itemid, START_CLOCK + seconds, value) for seconds, value in samples
        ]
        return itemid

    def alert(self, ts, message, title="Link down", chat="noc@chat.example") -> int:
        alert_id = len(self.rows["alerts"]) + 1
        self.rows["alerts"].append((alert_id, ts, message, title, chat))
        return alert_id
