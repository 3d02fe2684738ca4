"""Tests for alert payloads, charts and delivery. Alerts and recipients are synthetic, and no requests are sent."""

import struct
import zlib
from email import message_from_bytes
from pathlib import Path

import numpy as np

from linewatch.functions import charts
from linewatch.plans import alerts
from linewatch.sources.chat import build_multipart_request
from linewatch.sources.database import Database
from tests.compare import collect_sorted_rows
from tests.network import START_CLOCK, Network, hour


def decode_png(image: bytes) -> np.ndarray:
    assert image[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(image):
        end = offset + 8 + int.from_bytes(image[offset : offset + 4])
        assert zlib.crc32(image[offset + 4 : end]) == int.from_bytes(
            image[end : end + 4]
        )
        chunks[image[offset + 4 : offset + 8]] = image[offset + 8 : end]
        offset = end + 4
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    return np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )[:, 1:]


def test_payload_uses_first_valid_item_id(spark, source):
    network = Network()
    network.alert(hour(1), "Item ID: none, Item ID:\n042 Item ID: 43")
    network.alert(hour(1), "item id: 42", title=None)
    payloads = alerts.alert_payloads(
        spark,
        network.write(source),
        base_url="https://m.example/100%s",
        destination="d/",
    )
    url = "https://m.example/100%s/chart.php?from=now-1h&to=now&&itemids[0]=042&type=0&profileIdx=web.charts.filter"
    assert collect_sorted_rows(
        payloads, "alert_id", "item_id", "filepath", "destination", "chart_url"
    ) == [
        (1, "042", "graph_042.png", "d/", url),
        (2, None, None, "d/", None),
    ]
    assert payloads.where("alert_id = 2").first().caption == "\n\nitem id: 42"


def test_lookback_window_bounds_are_inclusive(spark, source):
    network = Network()
    network.item(
        "bng", "CPU", [(1799, 1), (1800, 2), (5400, 3), (5400, 3), (5400, 5), (5401, 4)]
    )
    network.alert(hour(1.5), "Item ID: 1")
    context = collect_sorted_rows(
        alerts.alert_context(spark, network.write(source)), "clock", "value"
    )
    assert context == [
        (START_CLOCK + 1800, 2),
        (START_CLOCK + 5400, 3),
        (START_CLOCK + 5400, 5),
    ]
    assert collect_sorted_rows(
        alerts.alert_context(spark, source, lookback_s=3601), "value"
    ) == [(1,), (2,), (3,), (5,)]
    series = collect_sorted_rows(
        alerts.alert_chart_series(spark, source), "slot", "samples", "shown_value"
    )
    assert series == [
        (0, 1, 2.0),
        *((slot, 0, 2.0) for slot in range(1, 11)),
        (11, 2, 4.0),
    ]


def test_chart_heights_are_proportional_to_slot_values(spark, source):
    network = Network()
    network.item("bng", "CPU", [(300, 50_000_000), (1800, 100_000_000), (3300, 0)])
    network.alert(hour(1), "Item ID: 1")
    network.alert(hour(1), "Item ID: 404")
    images = dict(
        collect_sorted_rows(
            alerts.alert_chart_delivery(spark, network.write(source)),
            "alert_id",
            "image",
        )
    )

    heights = (decode_png(images[1]) == charts.AREA).sum(axis=0)[15::30]
    assert np.round(heights / heights.max(), 1).tolist() == [0] + [0.5] * 5 + [
        1
    ] * 5 + [0]
    assert set(np.unique(decode_png(images[2]))) == {charts.PAPER, charts.GRID}


def test_formats_scale_labels():
    labels = {0: "0.0", 999: "999.0", 12_500_000: "12.5M", 2**63 - 1: "9.2E"}
    assert {value: charts.format_scale_label(value) for value in labels} == labels


def test_retries_only_failed_messages(spark, source, target, tmp_path):
    network = Network()
    for message, chat in [
        ("Item ID: 1", "up"),
        ("no item", "flaky"),
        ("Item ID: 1", None),
    ]:
        network.alert(hour(1), message, chat=chat)
    network.write(source)

    def send_and_get_statuses(unreachable: set[str] | None) -> list[str]:
        def fake_send(message) -> None:
            if message["number"] in unreachable:
                raise ConnectionError("no route")
            with Path(tmp_path, "received").open("a") as received:
                received.write(message["number"] + "\n")

        if unreachable is not None:
            alerts.send_queued(Database(spark, target), fake_send, connections=2)
        return [
            status
            for _, status in collect_sorted_rows(
                alerts.alert_chart_delivery(spark, source, target), "alert_id", "status"
            )
        ]

    assert send_and_get_statuses(None) == ["queued", "queued", "held"]
    assert send_and_get_statuses({"flaky"}) == ["sent", "failed", "held"]
    assert send_and_get_statuses(set()) == ["sent", "sent", "held"]
    assert Path(tmp_path, "received").read_text().split() == ["up", "flaky"]


def test_multipart_request_includes_fields_and_image():
    fields = {
        "number": "noc@chat.example",
        "caption": "Sessão caiu\n\nx",
        "filepath": "graph_1.png",
        "destination": "d/",
    }
    request = build_multipart_request(
        "http://chat.example/send", {**fields, "alert_id": 9, "image": b"\x89PNG\r\n"}
    )
    form = message_from_bytes(
        f"Content-Type: {request.get_header('Content-type')}\r\n\r\n".encode()
        + request.data
    )
    parts = {
        p.get_param("name", header="content-disposition"): p.get_payload(decode=True)
        for p in form.get_payload()
    }
    assert parts == {
        **{name: value.encode() for name, value in fields.items()},
        "file": b"\x89PNG\r\n",
    }
    assert (request.get_method(), request.get_header("Idempotency-key")) == (
        "POST",
        "9",
    )
