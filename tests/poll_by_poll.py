"""Naive reference implementation of session state that applies polls sequentially, to verify the set-based jobs."""

from linewatch.network import HUAWEI
from linewatch.plain_sql import plain_sql
from tests.compare import connect


def apply_polls_sequentially(
    source: str, vendor: str, *, stored: bool, purge: bool, by_arrival: bool = False
) -> list[dict]:
    """The final rows of both lists. With `by_arrival`, polls come as they landed and old ones are ignored."""
    with connect(source) as connection:

        def fetch_rows(sql: str) -> list[dict]:
            return connection.sql(sql).to_arrow_table().to_pylist()

        state = fetch_rows(
            f"FROM stored_sessions WHERE vendor = '{vendor}' AND {stored} ORDER BY row_id"
        )
        order_by = "landed_ts, poll_ts" if by_arrival else "poll_ts"
        polls = fetch_rows(
            f"FROM ({plain_sql('router_polls')}) WHERE vendor = '{vendor}' ORDER BY {order_by}"
        )
        sessions = fetch_rows(
            f"FROM ({plain_sql(f'{vendor}_session_history')}) ORDER BY ALL"
        )

    key = "snmp_index" if vendor == HUAWEI else "login"
    last_applied_ts = {}
    for device, ts in ((poll["device"], poll["poll_ts"]) for poll in polls):
        if last_applied_ts.get(device, ts) > ts:
            continue
        last_applied_ts[device] = ts
        polled = [
            row for row in sessions if (row["device"], row["poll_ts"]) == (device, ts)
        ]
        device_rows = [row for row in state if row["device"] == device]
        previously_online = {
            row[key]: row for row in device_rows if row["status"] == "online"
        }
        offline = [row for row in device_rows if row["status"] == "offline"]
        for disconnected_key in previously_online.keys() - {row[key] for row in polled}:
            row = previously_online[disconnected_key]
            updates = (
                {"vlan": "" if row["vlan"] is None else row["vlan"]}
                if vendor == HUAWEI
                else {"created_at": ts}
            )
            offline.append({**row, **updates, "status": "offline", "departed": True})
        if purge:
            offline = [
                row
                for row in offline
                if row["login"] not in {session["login"] for session in polled}
            ]
        online = [
            {
                **row,
                "status": "online",
                "created_at": ts,
                "vlan": None if row["vlan"] is None else str(row["vlan"]),
            }
            for row in polled
        ]
        state = [row for row in state if row["device"] != device] + offline + online
    return state
