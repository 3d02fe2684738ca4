"""Generator for a small random network of edge-case rows. All text is synthetic, and some is deliberately malformed.

Values are drawn from short lists so that ties, duplicates and exact boundary values occur frequently.
"""

import random
from datetime import datetime, timedelta

from linewatch.network import HUAWEI, MIKROTIK, Kind, Oid
from linewatch.operators.sessions import HUAWEI_WALKS
from linewatch.operators.traffic import METRIC_SUFFIXES
from tests.network import START_CLOCK, Network, hour

ROUTERS = [
    (HUAWEI, "h1"),
    (HUAWEI, "São/2=%+ x"),
    (HUAWEI, "007"),
    (MIKROTIK, "007"),
    (MIKROTIK, "m1"),
    (MIKROTIK, ""),
]
DEVICES = sorted({device for _, device in ROUTERS}) + ["silent", "gone"]
LOGINS = [
    "ana",
    "Ana",
    "bia",
    "caio",
    "jos\u00e9",
    "jose\u0301",
    ' b,"c"\\ ',
    "#d",
    "",
    "pppoe-e",
    "\uff5e",
    "\U0001f600",
]
ADDRESSES = [
    "192.0.2.1",
    "192.0.2.2",
    "192.0.2.3",
    "192.0.2.01",
    "0.0.0.0",
    "192.0.2",
    "192.0.2.4\r",
    "",
    None,
]
VLANS = ["100", "100", "100", "0100", "200", "", None, " 7", "1234567890"]
AGES = ["0", "60", "1799", "1800", "3600", "90000", "", None, "-5", "9" * 18, "9" * 19]
UPTIMES = [
    "5s",
    "29m59s",
    "30m",
    "1h",
    "1w2d3h4m5s",
    "0s",
    "5s1m",
    "1h1h",
    "10:05",
    "9" * 9 + "w",
    "9" * 10 + "s",
]
MACS = [f"02:AB:00:00:00:{n:02X}" for n in range(12)]
SERVICES = [
    "a1",
    "a1-b",
    "a10",
    "b",
    "x.y+",
    "x-y",
    "++",
    "p-q-r-s-t",
    "p-q-r-s-u",
    "\\E(",
    "two words",
    "zona-I",
    "é",
    "",
]
PORTS = [
    "GigabitEthernet0/1",
    "100GE0/2",
    "XGE0/3",
    "25GE1",
    "10GE1/0",
    "Vlanif10",
    "gi0",
    '"40GE"',
]
ALIASES = [
    "",
    "up = link",
    " é ",
    '"q"',
    "h1--Gi0",
    "007--x--y",
    "m1--",
    "--x",
    "silent--1",
    "nobody--1",
]
INTERFACES = ["v1", "v\x072", ""]
VLAN_INDEXES = ["1.0.100", "2.0.100", "2.0.200", "3.0.0100", "3.0.1234567890"]
POWERS = [
    "-2800",
    "-2701",
    "-2700",
    "-2600",
    "-2500",
    "-1200",
    "-1200",
    "-4000",
    "-2700.5",
    "+1.5",
    "0.5",
    "1,2",
    " 1",
    None,
]
VALUES = [0, 1, 7, 1000, 1000, 1001, 5000, 10**9, 2**63 - 3]
WHOIS = [
    "AS Name",
    "NO_NAME",
    " EXAMPLE\t NET ",
    "owner:",
    "owner:  Alfa: West\r",
    "x-owner:Beta",
    "Owner: No",
    "network:Org-Name:Gamma:1",
    "a:network:Org-Name:Eta",
    "netname:\x0bDELTA",
    "",
]


def make_edge_case_network(seed: int) -> Network:
    return _EdgeCaseNetwork(random.Random(seed))


class _EdgeCaseNetwork(Network):
    def __init__(self, rng: random.Random):
        super().__init__()
        self.chance, self.pick = rng, rng.choice
        for vendor, device in ROUTERS:
            self._router(vendor, device)
        self.capture("silent", hour(80), Kind.PPPOE_TERSE, ok=False)
        self._metrics()
        self._stored_state()
        self._peers()
        self._alerts()
        self.rows["captures"] = [
            row for row in self.rows["captures"] if not self.one_in(50)
        ]
        for table in (
            "captures",
            "capture_lines",
            "varbinds",
            "metric_history",
            "bgp_peers",
            "whois_lines",
            "alerts",
        ):
            self.rows[table] += self.some(self.rows[table], len(self.rows[table]) // 5)
            rng.shuffle(self.rows[table])
        self._peer_walks()
        self._gateway_replies()

    def one_in(self, n: int) -> bool:
        return self.chance.randrange(n) == 0

    def some(self, choices, max_count: int) -> list:
        return self.chance.choices(
            choices, k=self.chance.randint(max_count // 3, max_count)
        )

    def moment(self, hours: float) -> datetime:
        return hour(hours) + timedelta(seconds=self.pick([0, 0, 0, 0.5, 1]))

    def outcome(self, ts: datetime) -> dict:
        landed_ts = self.pick(
            [
                ts + timedelta(seconds=s)
                for s in [5] * 12 + [600, 600.5, 601, 3605, 20_000]
            ]
        )
        return {"ok": self.pick([True] * 30 + [False, None]), "landed": landed_ts}

    def damaged(self, lines: list[str]) -> list[str]:
        def maybe_corrupt(line: str) -> str:
            truncated = line[: self.chance.randint(0, len(line))]
            return self.pick(
                [line] * 12
                + [
                    line + "\r",
                    line + "\r\r",
                    truncated,
                    "\t" + line,
                    line + "\u2028x\x85",
                    " \x0b",
                ]
            )

        return [maybe_corrupt(line) for line in lines]

    def _router(self, vendor: str, device: str) -> None:
        sessions = []
        flapping_sessions = [
            self._session() | {"index": 20 + n, "login": f"b{n}", "vlan": "300"}
            for n in range(7)
        ]
        for step in sorted(self.chance.sample(range(40, 110), 36)):
            ts = self.moment(step / 2)
            churn = self.pick([1, 3, 6, 6, 20])
            sessions = [session for session in sessions if not self.one_in(churn)]
            sessions += [
                self._session()
                for _ in range(self.chance.randint(0, max(0, 10 - len(sessions))))
            ]
            polled_sessions = sessions + self.some(flapping_sessions, self.pick([0, 7]))
            (self._huawei_captures if vendor == HUAWEI else self._mikrotik_captures)(
                device, ts, polled_sessions
            )

    def _session(self) -> dict:
        login = self.pick(LOGINS)
        login_mac = MACS[LOGINS.index(login)]
        return {
            "index": self.pick([*range(14), "07", "1.3", "1234567890"]),
            "login": login,
            "ip_address": (
                self.pick(ADDRESSES)
                if self.one_in(2)
                else f"198.51.100.{self.chance.randrange(40)}"
            ),
            "vlan": self.pick(VLANS),
            "mac": (
                self.pick(MACS)
                if self.one_in(40)
                else self.pick([login_mac, login_mac.lower(), login_mac[:-1]])
            ),
        }

    def _huawei_captures(self, device: str, ts: datetime, sessions: list[dict]) -> None:
        for name, oid in HUAWEI_WALKS.items():
            varbinds = [
                (s["index"], "STRING", s.get(name, self.pick(AGES)))
                for s in sessions
                if not self.one_in(25)
            ]
            self.values(
                device,
                ts,
                oid,
                varbinds + [(99, "STRING", 'two\nlines "')] * self.one_in(2),
                **self.outcome(ts),
            )
        counters = [
            (
                index,
                self.pick(["INTEGER"] * 6 + ["Gauge32"]),
                self.pick(["0", "3", "3", "-1", "9" * 10, "4\n", "+2", None]),
            )
            for index in self.some(VLAN_INDEXES, 5)
        ]
        self.values(device, ts, Oid.VLAN_SESSIONS, counters, **self.outcome(ts))
        for oid in (Oid.OPTICAL_RX, Oid.OPTICAL_TX):
            snmp_types = ["INTEGER", "STRING", "Gauge32"] * 4 + ["NoSuchInstance"]
            powers = [
                (index, self.pick(snmp_types), self.pick(POWERS))
                for index in (1, 2, 2, 3, "3.1")
            ]
            self.values(
                device, ts, oid, [*powers, (4, "INTEGER", "-1234")], **self.outcome(ts)
            )
        if self.one_in(2):
            self._huawei_inventory(device, ts)

    def _huawei_inventory(self, device: str, ts: datetime) -> None:
        for oid, texts, indexes in (
            (Oid.IF_NAME, PORTS, range(1, 6)),
            (Oid.IF_ALIAS, ALIASES, range(1, 6)),
            (Oid.ENTITY_NAME, PORTS, range(1, 6)),
            (Oid.VLAN_SESSIONS, ["5"], VLAN_INDEXES),
        ):
            lines = [
                self._walk_line(oid, index, self.pick(texts[: self.pick([1, 99])]))
                for index in self.some(indexes, 9)
            ]
            padding = [""] * 74 * self.one_in(8) + [
                ".1.0.100 = INTEGER: 1",
                f'.{oid}8.1 = STRING: "Gi"',
            ]
            self.text(
                device,
                ts,
                Kind.SNMP_WALK,
                self.damaged(padding + lines),
                oid,
                **self.outcome(ts),
            )
        if self.one_in(3):
            entries = [
                f"{index} = {self.pick(ALIASES)}"
                for index in self.some(["1", " 2", "02", "3", ""], 2)
            ]
            self.text(
                device,
                ts,
                Kind.DESCRIPTION_FILE,
                self.damaged(entries),
                **self.outcome(ts),
            )
        totals = [
            "TOTAL : 57",
            "\tSUBTOTAL\t:\t007 x",
            "Total : 5",
            "TOTAL 7",
            "TOTAL : -1",
            "TOTAL : " + "9" * 19,
        ]
        self.text(
            device,
            ts,
            Kind.PPPOE_STATS,
            self.damaged(self.some(totals, 4)),
            self.pick(PORTS),
            **self.outcome(ts),
        )

    def _walk_line(self, oid: str, index, text: str) -> str:
        oid_prefix = self.pick([f".{oid}", f".{oid}", oid, f"iso{oid[1:]}"])
        value = self.pick(
            [f'STRING: "{text}"'] * 8
            + [f"STRING:{text}", ' "" ', "Hex-STRING: 47 69", "No Such Object"]
        )
        return f"{oid_prefix}.{index} = {value}"

    def _mikrotik_captures(
        self, device: str, ts: datetime, sessions: list[dict]
    ) -> None:
        extras = [""] * 12 + [
            " actual-mtu=1492",
            " note=<a name=b>",
            " name=",
            " x=<>mtu=9",
            " y=<z>interface=<<w>>",
        ]
        terse = [
            f"{i} DR user=x service={self.pick(SERVICES)} service={self.pick(SERVICES)} name=<pppoe-{s['login']}> "
            f"remote-address={s['mac']} interface={s['vlan'] or ''} "
            f"uptime={self.pick(UPTIMES)} mtu={i}{self.pick(extras)}"
            for i, s in enumerate(sessions)
        ]
        self.text(device, ts, Kind.PPPOE_TERSE, self.damaged(terse), **self.outcome(ts))
        active = [
            f"{i} R {s['login']} pppoe {s['mac']} {s['ip_address']}"
            for i, s in enumerate(sessions)
        ]
        headers = [
            "Flags: R - RADIUS, D - dynamic",
            "# NAME SERVICE CALLER-ID ADDRESS",
            " # NAME SERVICE CALLER-ID ADDRESS",
        ]
        self.text(
            device,
            ts,
            Kind.PPP_ACTIVE,
            self.damaged(self.some(headers, 2) + active),
            **self.outcome(ts),
        )
        if self.one_in(4):
            servers = [
                f' 0 {self.pick(" " * 9 + "XI|")} service-name="{name}" interface={self.pick(INTERFACES)} max-mtu=9'
                for name in self.some(SERVICES, 14)
            ]
            self.text(
                device,
                ts,
                Kind.PPPOE_SERVERS,
                self.damaged(servers),
                **self.outcome(ts),
            )

    def _metrics(self) -> None:
        suffixes = [
            *METRIC_SUFFIXES.values(),
            *[": Bits received"] * 6,
            ": Bits sent",
            ": Bits sent ",
            ": Status",
        ]
        templates = ["Cliente {}", "Interface <pppoe-{}>"] * 3 + [
            "Cliente <pppoe-{}>",
            "cliente {}",
            "Clientes {} -x",
        ]
        for _ in range(120):
            suffix = self.pick(suffixes)
            name = (
                self.pick(templates).format(self.pick(LOGINS))
                + " " * suffix.startswith("-")
                + suffix
            )
            step, values = (
                self.pick([1, 300, 1800, 1800, 10_800, 86_400]),
                VALUES[: self.pick([1, 4, 7, 9])],
            )
            ticks = self.some(range(40), self.pick([2, 50, 50]))
            end = self.pick([30, 50, 55]) * 3600
            samples = [
                (end - tick * step, self.pick(VALUES if self.one_in(20) else values))
                for tick in ticks
            ]
            self.item(self.pick(DEVICES[:5]), name, samples)
        self.rows["hosts"].append((99, "h1"))
        self.rows["metric_items"] += [
            (901, 99, "Cliente ana: Bits received"),
            (902, 404, "Cliente ana: Bits sent"),
        ]
        self.rows["metric_history"] += [
            (itemid, START_CLOCK + n, n)
            for itemid in (901, 902, 903, -1)
            for n in (0, 0, 9)
        ]

    def _stored_state(self) -> None:
        for row_id in range(90):
            vendor, device = self.pick(
                [*ROUTERS, (HUAWEI, "gone"), (MIKROTIK, "silent")]
            )
            status, login = self.pick(["online", "offline"]), self.pick(
                [*LOGINS, "old1", "old2", "old1", "old2"]
            )
            details = (
                self.pick(ADDRESSES),
                self.pick(VLANS),
                self.pick([None, 5]),
                self.pick([None, "1h"]),
                str(row_id),
            )
            created_at = hour(80 - 24 * self.pick([-1, 0.5, 1, 7, 30, 40]))
            index = self.pick([None, 1, 2, 3, 50])
            self.rows["stored_sessions"].append(
                (row_id, vendor, device, status, index, login, *details, created_at)
            )
        self.rows["stored_traffic"] = [
            (
                host,
                vendor,
                login,
                1,
                2,
                3,
                4 if vendor == HUAWEI else None,
                5,
                None,
                7,
                self.pick([None, hour(900)]),
            )
            for vendor, host in ROUTERS
            for login in LOGINS
        ]
        indexes = [*VLAN_INDEXES, "1.0.100 ", "9.0.9"]
        self.rows["vlan_allow_list"] = [
            (device, index) for device in DEVICES for index in self.some(indexes, 6)
        ]

    def _peers(self) -> None:
        addresses = [f"192.0.2.{n}" for n in range(12)] + ["2001:db8::1", "2001:db8::2"]
        asns = [None, *range(64512, 64520), 4_200_000_000]
        self.rows["bgp_peers"] = [
            (self.pick(DEVICES), self.pick(addresses), self.pick(asns))
            for _ in range(80)
        ]
        responses = {f"AS{asn}": self.some(WHOIS[:3], 2) for asn in asns}
        responses |= {address: self.some(WHOIS, 4) for address in addresses}
        self.rows["whois_lines"] = [
            (key, line_no, line)
            for key, lines in responses.items()
            for line_no, line in enumerate(lines, 9)
        ]

    def _peer_walks(self) -> None:
        indexes = {
            Oid.BGP_PEER_STATE: [f"192.0.2.{n}" for n in range(2, 14)],
            Oid.BGP_IPV6_PEER_STATE: [
                "32.1.13.184" + ".0" * 11 + suffix for suffix in (".1", ".2", "")
            ],
        }
        for device in DEVICES[1:]:
            for hours in self.chance.sample(range(20, 50, 2), 10):
                for target, arcs in indexes.items():
                    states = {
                        index: self.pick([*"1234566", "7", " 6", None])
                        for index in self.some(arcs, 12)
                    }
                    snmp_type = self.pick(["INTEGER"] * 9 + ["STRING"])
                    ok = device != "silent" and not self.one_in(8)
                    self.peer_walk(
                        device, self.moment(hours), target, states, snmp_type, ok
                    )
        repeated_oids = {
            row[:3] + (row[3] + 50, *row[4:6], "6")
            for row in self.some(self.rows["bgp_varbinds"], 60)
        }
        self.rows["bgp_varbinds"] += sorted(repeated_oids) * 2
        self.rows["bgp_captures"] += self.some(self.rows["bgp_captures"], 30)

    def _gateway_replies(self) -> None:
        replies = []
        for alert_id, ts in sorted(
            {row[:2] for row in self.rows["alerts"]}
            | {(0, hour(30.25)), (-1, hour(99))}
        ):
            for attempt in range(1, self.chance.randint(1, 4)):
                status = 200 if self.one_in(40) else self.pick([None, 202, 500])
                replies.append(
                    (
                        alert_id,
                        attempt,
                        ts + timedelta(seconds=300 * attempt),
                        status,
                        None,
                    )
                )
        self.rows["gateway_replies"] = replies + self.some(replies, 60)

    def _alerts(self) -> None:
        templates = ["Item ID: {}"] * 8 + [
            "Item ID: x\nItem ID:\n\t0{} Item ID: 1",
            "item id: {}",
            "Item ID: {}" + "0" * 20,
        ]
        for _ in range(90):
            itemid = self.chance.randint(1, 125)
            start = self.pick([10, 24, 30, 48, 50, 50.5, 55])
            for quarter in self.some(range(5), 4):
                message = (
                    None if self.one_in(30) else self.pick(templates).format(itemid)
                )
                chat = self.pick(["noc@chat.example"] * 5 + ["", None])
                self.alert(
                    self.moment(start + quarter / 4),
                    message,
                    self.pick(["Down 100%", "\U0001f534", None]),
                    chat,
                )
