"""Device events (``machine_events``): binary decoding with quarantine, re-encoding,
address text, and a per-address state machine that alerts on invalid transitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codec import event_type_letter, event_type_ordinal, ipv4_text, le_int32, le_int32_bytes
from eventide.operators.folds import keyed_fold
from eventide.operators.scan import block_of_position
from eventide.plans.inputs import load


def decode_events(raw: DataFrame) -> DataFrame:
    """Decodes 8-byte payloads; malformed ones keep their row with a reject reason."""
    p = F.col("payload")
    ordinal = le_int32(p, 5)
    reason = (
        F.when(p.isNull(), F.lit("null payload"))
        .when(F.octet_length(p) != 8, F.lit("payload is not 8 bytes"))
        .when((ordinal < 0) | (ordinal > 6), F.lit("unknown event type"))
    )
    d = raw.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return d.select(
        "seq",
        "received_at",
        F.when(ok, le_int32(p, 1)).alias("source_address"),
        F.when(ok, event_type_letter(ordinal)).alias("event_type"),
        "reject_reason",
    )


def machine_event_decode(spark: SparkSession, base: str) -> DataFrame:
    """Decoded device events, with malformed messages quarantined by reason."""
    return decode_events(load(spark, base, "machine_events"))


def encode_events(decoded: DataFrame) -> DataFrame:
    """The 8-byte wire form of decoded events."""
    return decoded.where(F.col("reject_reason").isNull()).select(
        "seq",
        F.concat(le_int32_bytes(F.col("source_address")), le_int32_bytes(event_type_ordinal(F.col("event_type")))).alias(
            "payload"
        ),
    )


def machine_event_encode(spark: SparkSession, base: str) -> DataFrame:
    """Valid device events re-encoded for publishing."""
    return encode_events(machine_event_decode(spark, base))


def source_address_text(spark: SparkSession, base: str) -> DataFrame:
    """Dotted IPv4 text and event count of every address in valid events."""
    d = machine_event_decode(spark, base).where(F.col("reject_reason").isNull())
    return d.groupBy("source_address").agg(F.count(F.lit(1)).alias("events")).select(
        "source_address", ipv4_text(F.col("source_address")).alias("address_text"), "events"
    )


# The device state machine: state -> {event type -> next state}. Reaching Terminal
# returns the address to Initial.
TRANSITIONS = {
    "Initial": {"a": "W", "c": "X"},
    "W": {"b": "Y"},
    "X": {"b": "Y", "d": "Z"},
    "Y": {"e": "Z"},
    "Z": {"g": "Terminal"},
}
STATES = ["Initial", "W", "X", "Y", "Z"]
_STATE_INDEX = {s: i for i, s in enumerate(STATES)}
_EVENT_INDEX = {e: i for i, e in enumerate("abcdefg")}


def _transition_table() -> np.ndarray:
    """next[state, event] as state indices; -1 marks an invalid transition."""
    table = np.full((len(STATES), 7), -1, dtype=np.int64)
    for s, moves in TRANSITIONS.items():
        for e, t in moves.items():
            table[_STATE_INDEX[s], _EVENT_INDEX[e]] = _STATE_INDEX["Initial" if t == "Terminal" else t]
    return table


_NEXT = _transition_table()


def _block_summary(g: dict) -> list[tuple]:
    """For one (address, block) group: the end state reached from each start state."""
    events = [_EVENT_INDEX[e] for e in g["event_type"].tolist()]
    out = []
    for start in range(len(STATES)):
        s = start
        for e in events:
            n = _NEXT[s, e]
            if n >= 0:
                s = n
        out.append((int(g["source_address"][0]), int(g["block"][0]), start, int(s)))
    return out


def _replay(g: dict) -> list[tuple]:
    """Replays one (address, block) group from its known start state, emitting alerts."""
    s = int(g["start_state"][0])
    out = []
    for seq, e in zip(g["seq"].tolist(), g["event_type"].tolist()):
        n = _NEXT[s, _EVENT_INDEX[e]]
        if n < 0:
            out.append((int(seq), int(g["source_address"][0]), STATES[s], e))
        else:
            s = int(n)
    return out


def state_machine_alerts(valid: DataFrame, block_rows: int = 1 << 20) -> DataFrame:
    """Runs every address through the state machine in ``seq`` order; an event with no
    transition alerts with the state before it and leaves the state unchanged.

    A busy address is cut into blocks of ``seq``. The machine is a function on five
    states, and functions compose, so each block is first summarised as "end state for
    each start state"; a per-address pass over the (small) block summaries finds every
    block's true start state; then all blocks replay in parallel. No task ever holds
    more than one block of an address.
    """
    d = valid.select("seq", "source_address", "event_type").withColumn("block", block_of_position("seq", block_rows))
    summary = keyed_fold(
        d, ["source_address", "block"], ["seq"], _block_summary,
        "source_address INT, block LONG, start INT, finish INT", ["source_address", "block", "event_type"],
    )

    def chain(g: dict) -> list[tuple]:
        out, s = [], 0
        blocks, starts, finishes = g["block"].tolist(), g["start"].tolist(), g["finish"].tolist()
        ends = {}
        for b, st, fi in zip(blocks, starts, finishes):
            ends.setdefault(b, {})[st] = fi
        for b in sorted(ends):
            out.append((int(g["source_address"][0]), int(b), s))
            s = ends[b][s]
        return out

    starts = keyed_fold(
        summary, ["source_address"], ["block", "start"], chain,
        "source_address INT, block LONG, start_state INT", ["source_address", "block", "start", "finish"],
    )
    with_start = d.join(starts, ["source_address", "block"])
    return keyed_fold(
        with_start, ["source_address", "block"], ["seq"], _replay,
        "seq LONG, source_address INT, state STRING, event_type STRING",
        ["seq", "source_address", "event_type", "start_state"],
    )


def state_machine_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Decodes device events and alerts on invalid state transitions per address."""
    valid = machine_event_decode(spark, base).where(F.col("reject_reason").isNull())
    return state_machine_alerts(valid)


MACHINE_EVENT_DECODE_SQL = """
WITH d AS (SELECT seq, received_at, payload, octet_length(payload) AS n, hex(payload) AS h FROM machine_events),
v AS (SELECT *,
        CASE WHEN n = 8 THEN CAST('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2)
                                  AS BIGINT) END AS o_u,
        CASE WHEN n = 8 THEN CAST('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2)
                                  AS BIGINT) END AS a_u
      FROM d),
w AS (SELECT *, CASE WHEN o_u >= 2147483648 THEN o_u - 4294967296 ELSE o_u END AS o,
                CASE WHEN a_u >= 2147483648 THEN a_u - 4294967296 ELSE a_u END AS a FROM v),
r AS (SELECT *, CASE WHEN payload IS NULL THEN 'null payload' WHEN n <> 8 THEN 'payload is not 8 bytes'
                     WHEN o < 0 OR o > 6 THEN 'unknown event type' END AS reason FROM w)
SELECT seq, received_at, CASE WHEN reason IS NULL THEN CAST(a AS INTEGER) END AS source_address,
       CASE WHEN reason IS NULL THEN chr(97 + CAST(o AS INTEGER)) END AS event_type, reason AS reject_reason
FROM r
"""

MACHINE_EVENT_ENCODE_SQL = """
WITH d AS (SELECT seq, payload, hex(payload) AS h FROM machine_events WHERE octet_length(payload) = 8)
SELECT seq, payload FROM d
WHERE CAST('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2) AS BIGINT) <= 6
"""

SOURCE_ADDRESS_TEXT_SQL = """
WITH d AS (SELECT hex(payload) AS h FROM machine_events WHERE octet_length(payload) = 8),
v AS (SELECT CAST('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2) AS BIGINT) AS a_u
      FROM d
      WHERE CAST('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2) AS BIGINT) <= 6)
SELECT CAST(CASE WHEN a_u >= 2147483648 THEN a_u - 4294967296 ELSE a_u END AS INTEGER) AS source_address,
       CAST((a_u >> 24) & 255 AS VARCHAR) || '.' || CAST((a_u >> 16) & 255 AS VARCHAR) || '.'
         || CAST((a_u >> 8) & 255 AS VARCHAR) || '.' || CAST(a_u & 255 AS VARCHAR) AS address_text,
       count(*) AS events
FROM v GROUP BY a_u
"""
