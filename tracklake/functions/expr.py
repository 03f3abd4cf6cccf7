"""Column expressions used across operators.

Everything here builds Catalyst expressions from ``pyspark.sql.functions``;
nothing runs Python per row, so the expressions stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default evaluation instant for reports that depend on "now".
DEFAULT_AS_OF = "2024-12-31 00:00:00"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word(c: Column | str) -> Column:
    """Vocabulary value as compared: surrounding white space trimmed, lower case."""
    return F.lower(F.trim(col_of(c)))


def is_word(c: Column | str, *values: str) -> Column:
    """True when the trimmed, lower-cased value is one of ``values`` (null stays null)."""
    w = word(c)
    if len(values) == 1:
        return w == F.lit(values[0])
    return w.isin(*values)


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Doubles are first turned into an exact decimal (``2.675`` stays 2.675),
    so ties round up as written rather than as their binary approximation.
    """
    return F.round(col_of(c).cast("decimal(38,12)"), places).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    n, d = col_of(num), col_of(den)
    return F.when(d.isNotNull() & (d != 0), n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def risk_band(score: Column | str) -> Column:
    """Shared risk bands: >= 75 low, >= 50 medium, >= 25 high, else critical."""
    s = col_of(score)
    return (
        F.when(s >= 75, "low")
        .when(s >= 50, "medium")
        .when(s >= 25, "high")
        .otherwise("critical")
    )


def band_index(value: Column | str, thresholds: Sequence[float]) -> Column:
    """Index of the first descending threshold ``value`` reaches, else len(thresholds)."""
    v = col_of(value)
    out = F.lit(len(thresholds))
    for i in reversed(range(len(thresholds))):
        out = F.when(v >= F.lit(float(thresholds[i])), F.lit(i)).otherwise(out)
    return out.cast("int")


def lookup(c: Column, mapping: dict, default=None) -> Column:
    """Map a column through a small literal dictionary (CASE WHEN chain)."""
    out = F.lit(default) if not isinstance(default, Column) else default
    for key, value in reversed(list(mapping.items())):
        out = F.when(c == F.lit(key), F.lit(value)).otherwise(out)
    return out


# Severity vocabularies: the stored value (trimmed, lower-cased) in any of the
# tracker's three vocabularies, mapped to one rank; rank 1 is the most severe.
SEVERITY_RANKS = {
    "1": 1, "fatal": 1, "critical": 1,
    "2": 2, "serious": 2, "major": 2,
    "3": 3, "normal": 3,
    "4": 4, "minor": 4,
    "suggestion": 5,
}
# Declared severity label of each rank.
SEVERITY_LABELS = {1: "fatal", 2: "serious", 3: "normal", 4: "minor", 5: "suggestion"}

# Unknown, empty and null severities: exports call them normal, batch reports minor.
UNKNOWN_SEVERITY_RANK = {"normal": 3, "minor": 4}


def severity_rank(c: Column | str, unknown_as: str | None = "normal") -> Column:
    """Rank 1-5 of a stored severity; unknown values get ``unknown_as``'s rank (or null)."""
    default = UNKNOWN_SEVERITY_RANK[unknown_as] if unknown_as else None
    w = word(c)
    out = F.lit(default).cast("int")
    for rank in (5, 4, 3, 2, 1):
        keys = [k for k, v in SEVERITY_RANKS.items() if v == rank]
        out = F.when(w.isin(*keys), F.lit(rank)).otherwise(out)
    return out


def severity_label(c: Column | str, unknown_as: str | None = "normal") -> Column:
    """Declared label of a stored severity (see ``severity_rank``)."""
    return lookup(severity_rank(c, unknown_as), SEVERITY_LABELS)


# Display labels shown on the dashboard, by stored code.
SEVERITY_DISPLAY = {
    "fatal": "致命", "serious": "严重", "normal": "一般", "minor": "轻微",
    "suggestion": "建议", "critical": "致命", "major": "严重",
}
STATUS_DISPLAY = {"done": "已完成", "doing": "进行中", "todo": "待办", "closed": "已关闭"}


def display_label(c: Column | str, mapping: dict) -> Column:
    """Display label of an exact stored code; other codes pass through."""
    cc = col_of(c)
    return lookup(cc, mapping, default=cc)


# Task priority as a number for the duration model.
PRIORITY_VALUES = {"urgent": 5, "high": 4, "medium": 3, "low": 2}
# Hours multiplier of the duration heuristic, by task priority.
PRIORITY_MULTIPLIERS = {"urgent": 0.7, "high": 0.85, "medium": 1.0, "low": 1.3}


def priority_value(c: Column | str) -> Column:
    return lookup(word(c), PRIORITY_VALUES, default=3).cast("int")


def priority_multiplier(c: Column | str) -> Column:
    return lookup(word(c), PRIORITY_MULTIPLIERS, default=1.0).cast("double")


def ts_literal(value: str) -> Column:
    """A UTC timestamp literal."""
    return F.to_timestamp(F.lit(value))


def array_of_true(pairs: Iterable[tuple[Column, str]]) -> Column:
    """Ordered array of the labels whose condition holds."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs]))
