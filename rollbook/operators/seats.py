"""Allocate seats in request order, accounting for seats released by drops.

Claims that no drop can affect are simply ranked. For the rest, each decision depends on the earlier
ones, so a non-skewed offering is processed sequentially.

An offering too large for one task is resolved with running sums instead. These give upper and lower
bounds on occupancy at every point, which resolves most requests without knowing the earlier
outcomes. The offering's first slice is also processed sequentially to guarantee progress, and the
procedure repeats on the unresolved requests until they fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.values import null_as_false
from rollbook.operators.ordered import SLICE, OrderedGroups, running_min, total
from rollbook.plans.joins import skew_join, union_all, with_match_flag
from rollbook.plans.lineage import materialize
from rollbook.sources.records import OFFERING_STUDENT_KEY

# Sentinels for the ``held_until`` of a seat that is never dropped and the ``room`` of an unlimited offering.
FOREVER = 2**63 - 1
UNLIMITED = 2**62

# Event types, in tie-break order for the same ``moment``. A drop releases the seat of an unresolved
# claim if that claim was admitted; a move is an already confirmed change in available capacity.
_CLAIM, _DROP, _MOVE = range(3)

_HOLD = [*OFFERING_STUDENT_KEY, "request_seq", "held_until"]
_HOLD_SCHEMA = (
    "offering_id string, student_id string, request_seq bigint, held_until bigint"
)


def admit_claims(claims: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the admitted claims: those where a seat is free and the student holds none from an earlier claim.

    Args:
        claims: ``offering_id``, ``student_id``, ``request_seq``; ``held_until``, the request after
            which the seat would be released; and ``room``, the offering's capacity minus the
            seats occupied before the first request.
        releases: ``offering_id`` and ``request_seq`` of each request that frees an initially occupied seat.
    """
    is_limited = F.col("room") < UNLIMITED
    # A drop affects the whole offering if capacity is limited, and only its own student otherwise.
    claims = claims.withColumn(
        "rivals",
        F.struct(
            "offering_id", F.when(~is_limited, F.col("student_id")).alias("student")
        ),
    )
    release_keys = releases.select(
        F.struct("offering_id", F.lit(None).cast("string").alias("student")).alias(
            "rivals"
        )
    )
    flagged = with_match_flag(
        claims,
        _filter_dropped_claims(claims).select("rivals").union(release_keys),
        "rivals",
        "has_drops",
    )
    flagged = materialize(flagged.drop("rivals"))

    admitted_dfs = [_admit_first_come_first_served(flagged.filter("NOT has_drops"))]
    claims = flagged.filter("has_drops").drop("has_drops")
    seat_changes = _build_seat_changes(releases, "request_seq", 1)
    while True:
        events = OrderedGroups.of(
            materialize(_build_events(claims, seat_changes)),
            "offering_id",
            ["moment", "kind"],
        )
        if not events.is_split:
            return union_all(
                [*admitted_dfs, materialize(events.walk(_admit_in_order, _HOLD_SCHEMA))]
            )
        admitted, claims = _resolve_by_bounds(events)
        admitted_dfs.append(admitted)
        seat_changes = _build_seat_changes(admitted, "request_seq", -1).union(
            _build_seat_changes(_filter_dropped_claims(admitted), "held_until", 1)
        )
        seat_changes = skew_join(
            seat_changes,
            claims.select("offering_id").distinct(),
            "offering_id",
            "left_semi",
        )


def _admit_first_come_first_served(claims: DataFrame) -> DataFrame:
    """Admit each student's first claim in request order, up to capacity. Assumes no seats are released."""
    first_claims = claims.groupBy(*OFFERING_STUDENT_KEY, "room").agg(
        F.min("request_seq").alias("request_seq"),
        F.min("held_until").alias("held_until"),
    )
    queues = OrderedGroups.of(
        first_claims, "offering_id", "request_seq", sized_like=claims
    )
    return materialize(
        queues.with_preceding(ahead=total(F.lit(1)))
        .rows.filter("ahead < room")
        .select(_HOLD)
    )


def _filter_dropped_claims(claims: DataFrame) -> DataFrame:
    return claims.filter(F.col("held_until") < FOREVER)


def _build_seat_changes(df: DataFrame, seq_column: str, delta: int) -> DataFrame:
    return df.select(
        "offering_id", F.col(seq_column).alias("moment"), F.lit(delta).alias("change")
    )


def _build_events(claims: DataFrame, seat_changes: DataFrame) -> DataFrame:
    return union_all(
        [
            claims.withColumns({"moment": F.col("request_seq"), "kind": F.lit(_CLAIM)}),
            _filter_dropped_claims(claims).withColumns(
                {"moment": F.col("held_until"), "kind": F.lit(_DROP)}
            ),
            seat_changes.withColumn("kind", F.lit(_MOVE)),
        ]
    )


def _admit_in_order(events: Iterator[Any]) -> Iterator[tuple]:
    seat_holders, capacity_delta = {}, 0
    for event in events:
        if event.kind == _MOVE:
            capacity_delta += event.change
        elif event.kind == _DROP:
            if seat_holders.get(event.student_id) == event.request_seq:
                del seat_holders[event.student_id]
        elif (
            event.student_id not in seat_holders
            and len(seat_holders) < event.room + capacity_delta
        ):
            seat_holders[event.student_id] = event.request_seq
            yield event.offering_id, event.student_id, event.request_seq, event.held_until


def _resolve_by_bounds(events: OrderedGroups) -> tuple[DataFrame, DataFrame]:
    """Run one iteration over split offerings and return the admitted and unresolved claims."""
    first_slices = (
        events.split_groups()
        .rows.groupBy("offering_id")
        .agg(F.min(SLICE).alias("first_slice"))
    )
    events = events.transform(
        lambda df: skew_join(df, first_slices, "offering_id", "left")
    )
    is_sequential = F.col(SLICE).eqNullSafe(F.col("first_slice"))

    admitted_in_order = events.transform(lambda df: df.filter(is_sequential)).walk(
        _admit_in_order, _HOLD_SCHEMA
    )
    with_bounds = _with_occupancy_bounds(events.split_groups())
    candidates = materialize(
        with_bounds.filter(~is_sequential & (F.col("fewest_held") < F.col("room")))
    )
    is_guaranteed = F.col("is_first") & (F.col("most_held") < F.col("room"))
    admitted = materialize(
        admitted_in_order.union(candidates.filter(is_guaranteed).select(_HOLD))
    )

    hold_ends = admitted.groupBy(OFFERING_STUDENT_KEY).agg(
        F.max("held_until").alias("seated_until")
    )
    unresolved = skew_join(
        candidates.filter(~is_guaranteed), hold_ends, OFFERING_STUDENT_KEY, "left"
    )
    return admitted, unresolved.filter(
        ~null_as_false(F.col("request_seq") <= F.col("seated_until"))
    ).select(*_HOLD, "room")


def _with_occupancy_bounds(events: OrderedGroups) -> DataFrame:
    """Return each claim with the ``room`` at that point and bounds on the seats held by earlier claims.

    The upper bound, ``most_held``, assumes every claim takes a seat and none is dropped. The lower
    bound, ``fewest_held``, assumes only a student's first claim takes a seat and every drop releases
    one. Both are capped at capacity; a capped running sum equals the uncapped sum minus its maximum
    overflow so far.
    """
    first_claims = events.rows.groupBy(OFFERING_STUDENT_KEY).agg(
        F.min("request_seq").alias("first_seq")
    )
    is_claim = F.col("kind") == _CLAIM
    is_drop = F.col("kind") == _DROP
    is_first = null_as_false(is_claim & (F.col("request_seq") == F.col("first_seq")))
    capacity = F.col("room") + F.col("moved")
    zero = F.lit(0)
    occupancy_cap = F.when(is_claim, F.greatest(capacity, zero))
    running_totals = (
        events.transform(
            lambda df: skew_join(df, first_claims, OFFERING_STUDENT_KEY, "left")
        )
        .with_preceding(
            moved=total(F.col("change")),
            all_claims=total(is_claim),
            sure_claims=total(is_first.cast("int") - is_drop.cast("int")),
        )
        .transform(lambda df: materialize(df.filter(is_claim)))
        .with_preceding(
            all_slack=running_min(occupancy_cap - F.col("all_claims") - 1),
            sure_slack=running_min(
                occupancy_cap - F.col("sure_claims") - is_first.cast("int")
            ),
        )
    )
    return running_totals.rows.withColumns(
        {
            "is_first": is_first,
            "room": capacity,
            "most_held": F.col("all_claims") + F.least("all_slack", zero),
            "fewest_held": F.greatest(
                F.col("sure_claims") + F.least("sure_slack", zero), zero
            ),
        }
    )
