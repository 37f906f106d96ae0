"""Deliver payload chunks to the receiver from the executors and record each response once.

Payload rows are numbered into chunks of at most ``chunk`` rows inside each partition
(``mapInPandas``), one request per chunk, so requests run in parallel with at most one
in flight per task; the partition count caps concurrency. The responses are written out
once and read back, so later steps never re-evaluate the sending plan. A retried task
sends its chunks again (at-least-once); the receiver answers per key, so a repeat is
harmless. Keep speculation off for delivery jobs.

A request that breaks is logged and recorded without a status, like one that timed out, and the next one is sent.
Every task commits the answers it got by itself, so even if the job fails, those of finished tasks are kept.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgerlift.schemas import RECEIVER_RESPONSES
from ledgerlift.sources.tables import list_names

LOG = logging.getLogger("ledgerlift.delivery")
RESPONSE_DDL = "response_id bigint, entity string, endpoint string, sent_at timestamp_ntz, http_status int, body string"


class HttpTransport:
    """POST JSON with the receiver's API-key header; a timeout or network error has no status."""

    def __init__(self, base_url: str, api_key: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout = timeout

    def post(self, endpoint: str, body: bytes, request_id: int) -> tuple[int | None, str | None]:
        request = urllib.request.Request(
            self.base_url + endpoint, data=body, method="POST",
            headers={"Content-Type": "application/json", "Accept": "application/json", "X-API-Key": self.api_key})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


class FileDropTransport:
    """Drop each request body as a JSON file in a folder a receiver collects from.

    The file name is derived from the request id, so a retried task overwrites its own
    file. Nothing is acknowledged here (status 202, no body); the receiver's answers
    come back later as responses. Executors open the folder themselves, so name its file system
    (``sources.tables.qualified``); a bare path is local to each executor.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def post(self, endpoint: str, body: bytes, request_id: int) -> tuple[int | None, str | None]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.folder if "://" in self.folder
                                                  else "file://" + self.folder.removeprefix("file:"))
        target = f"{base}/{endpoint.strip('/').replace('/', '_')}"
        filesystem.create_dir(target, recursive=True)
        with filesystem.open_output_stream(f"{target}/{request_id:020d}.json") as out:
            out.write(body)
        return 202, None


# Requests under way at the same time, unless a caller asks for another number.
MAX_PARALLEL = 8


def _answer(transport, entity: str, endpoint: str, body: str, request_id: int) -> pd.DataFrame:
    """The recorded response to one request; one that breaks off has no status, like one that timed out."""
    sent_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        status, text = transport.post(endpoint, body.encode("utf-8"), request_id)
    except Exception:
        LOG.exception("Request %s to %s broke off; going on with the next", request_id, endpoint)
        status, text = None, None
    return pd.DataFrame({"response_id": [request_id], "entity": [entity], "endpoint": [endpoint], "sent_at": [sent_at],
                         "http_status": pd.array([status], dtype="Int32"), "body": [text]})


def _sender(entity: str, endpoint: str, transport, chunk: int, run_key: str):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        buffered = 0

        def flush(frame: pd.DataFrame) -> pd.DataFrame:
            ids = frame["id"].tolist()
            request_id = xxhash.xxh64_intdigest(f"{run_key}|{entity}|{ids[0]}|{ids[-1]}|{len(ids)}") >> 1
            return _answer(transport, entity, endpoint, "[" + ",".join(frame["payload"].tolist()) + "]", request_id)

        for batch in batches:
            pending.append(batch)
            buffered += len(batch)
            while buffered >= chunk:
                frame = pd.concat(pending, ignore_index=True)
                yield flush(frame.iloc[:chunk])
                rest = frame.iloc[chunk:]
                pending, buffered = ([rest], len(rest)) if len(rest) else ([], 0)
        if buffered:
            yield flush(pd.concat(pending, ignore_index=True))
    return send


def deliver(payloads: DataFrame, entity: str, endpoint: str, transport, responses_path: str,
            chunk: int = 50, max_parallel: int = MAX_PARALLEL, run_key: str = "") -> DataFrame:
    """Send ``payloads`` (id, payload) in chunks and return the recorded responses.

    Rows are clustered by id range and sorted within each task, so each chunk holds
    consecutive queue entries. ``max_parallel`` caps simultaneous requests.
    """
    # Ship this module's code with the task, so executors need pandas and xxhash but not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = payloads.select("id", "payload")
    rows = rows.repartitionByRange(max_parallel, "id").sortWithinPartitions("id")
    sent = rows.mapInPandas(_sender(entity, endpoint, transport, chunk, run_key), RESPONSE_DDL)
    return _recorded(sent, endpoint, responses_path)


def send_requests(requests: DataFrame, entity: str, endpoint: str, transport, responses_path: str,
                  max_parallel: int = MAX_PARALLEL) -> DataFrame:
    """Send ready-made ``requests`` (``request_id``, ``body``), each once, and return the recorded responses."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request_id, body in zip(batch["request_id"].tolist(), batch["body"].tolist()):
                yield _answer(transport, entity, endpoint, body, request_id)

    rows = requests.select("request_id", "body").repartition(max_parallel, "request_id")
    return _recorded(rows.mapInPandas(send, RESPONSE_DDL), endpoint, responses_path)


def _recorded(sent: DataFrame, endpoint: str, responses_path: str) -> DataFrame:
    """Run the requests, every task saving its answers by itself, and read the answers back."""
    try:
        sent.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(responses_path)
    except Exception:
        if not any(name.startswith("part-") for name in list_names(sent.sparkSession, responses_path)):
            raise
        LOG.exception("Not all requests to %s were sent; going on with the answers of the others", endpoint)
    return sent.sparkSession.read.schema(RECEIVER_RESPONSES).parquet(responses_path)
