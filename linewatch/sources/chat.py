"""Send chart messages to a chat gateway from the executors."""

import sys
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Sender = Callable[[Mapping], None]
FORM_FIELDS = ("number", "caption", "filepath", "destination")


def build_multipart_request(url: str, message: Mapping) -> urllib.request.Request:
    """Build a multipart POST request from the message's fields, attaching its image, if any, as `file`."""
    boundary = uuid.uuid4().hex
    parts = [
        (f'name="{name}"', message[name].encode())
        for name in FORM_FIELDS
        if message[name] is not None
    ]
    if message["image"] is not None:
        parts.append(
            (
                f'name="file"; filename="{message["filepath"]}"\r\nContent-Type: image/png',
                message["image"],
            )
        )
    body = b"".join(
        f"--{boundary}\r\nContent-Disposition: form-data; {header}\r\n\r\n".encode()
        + content
        + b"\r\n"
        for header, content in parts
    )
    headers = {
        "Content-Type": f"multipart/form-data; boundary={boundary}",
        "Idempotency-Key": str(message["alert_id"]),
    }
    return urllib.request.Request(url, body + f"--{boundary}--\r\n".encode(), headers)


def http_sender(url: str, timeout_s: float = 30) -> Sender:
    def send(message: Mapping) -> None:
        urllib.request.urlopen(
            build_multipart_request(url, message), timeout=timeout_s
        ).close()

    return send


def send_messages(
    messages: DataFrame, sender: Sender, num_connections: int
) -> DataFrame:
    """Send each message and return (alert_id, error), with a null error on success.

    Messages are sent whenever the result is evaluated, so write it only once. A retried task resends its
    messages; the gateway can deduplicate them by idempotency key.
    """

    def try_send(message: Mapping) -> str | None:
        try:
            sender(message)
        except (OSError, HTTPException) as error:
            return f"{type(error).__name__}: {error}"
        return None

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(map(try_send, batch.to_pylist()), pa.string())
            yield pa.record_batch({"alert_id": batch["alert_id"], "error": errors})

    return messages.repartition(num_connections, "alert_id").mapInArrow(
        send_partition, "alert_id bigint, error string"
    )
