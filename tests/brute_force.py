"""Pure-Python reference implementations for verifying the distributed jobs."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from cardscreen.operators.rules import Rules


def distance_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Compute the great-circle distance using the spherical law of cosines."""
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (start, end))
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
        lat2
    ) * math.cos(lon1 - lon2)
    return 111.18957696 * math.degrees(math.acos(max(-1, min(1, cosine))))


def screen(
    rows: list[dict], rules: Rules = Rules(), adaptive: bool = False
) -> list[tuple]:
    """Screen rows sequentially and return each row's ``seq``, applied limit and reason.

    Rows must include coordinates, the card profile and its initial position (``start_ts``, ``start_lat``, ``start_lon``).
    """
    positions = {}
    amounts = defaultdict(list)
    results = []
    for row in sorted(rows, key=lambda row: row["seq"]):
        card_id = row["card_id"]
        txn_position = (row["txn_ts"], row["lat"], row["lon"])
        limit = (row["ucl"] or 0.0) * rules.limit_factor
        if adaptive and len(amounts[card_id]) >= 10:
            unrounded_limit = statistics.mean(
                amounts[card_id][-10:]
            ) + 3 * statistics.pstdev(amounts[card_id][-10:])
            limit = float(
                Decimal(repr(unrounded_limit)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
        last_position = positions.get(
            card_id, (row["start_ts"], row["start_lat"], row["start_lon"])
        )
        checks = {
            "no_card": card_id is None,
            "bad_amount": row["amount"] is None or math.isnan(row["amount"]),
            "over_limit": (row["amount"] or 0) > limit,
            "low_score": (row["credit_score"] or 0) < rules.min_score,
            "bad_timestamp": row["txn_ts"] is None,
            "too_fast": _too_fast(last_position, txn_position, rules.max_kmh),
        }
        reason = next((name for name, triggered in checks.items() if triggered), None)
        if reason is None:
            positions[card_id] = txn_position
            amounts[card_id].append(row["amount"])
        results.append((row["seq"], None if card_id is None else limit, reason))
    return results


def area_under_curve(labeled_scores: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a fraud row scores above a genuine row, counting ties as half."""
    counts_by_score = defaultdict(lambda: [0, 0])
    for score, is_fraud in labeled_scores:
        counts_by_score[score][is_fraud] += 1
    concordant_pairs = n_genuine_below = 0
    for _, (n_genuine, n_fraud) in sorted(counts_by_score.items()):
        concordant_pairs += n_fraud * (n_genuine_below + n_genuine / 2)
        n_genuine_below += n_genuine
    return concordant_pairs / (
        n_genuine_below * (len(labeled_scores) - n_genuine_below)
    )


def _too_fast(
    start: tuple[datetime, float, float],
    end: tuple[datetime, float, float],
    max_kmh: float,
) -> bool:
    if None in start or None in end:
        return False
    hours = (end[0] - start[0]).total_seconds() / 3600
    return hours <= 0 or distance_km(start[1:], end[1:]) / hours > max_kmh
