"""Hand-correction (override) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _rule_columns(rules: DataFrame, key: str, columns: list[str], with_drop: bool) -> DataFrame:
    """One row per match key: for each column the (fix_id, new_value) of its latest 'set' rule."""
    aggs = [
        F.max(F.when((F.col("action") == "set") & (F.col("target_column") == c),
                     F.struct(F.col("fix_id").alias("fix_id"), F.col("new_value").alias("value"))))
        .alias(f"_set_{c}")
        for c in columns
    ]
    if with_drop:
        aggs.append(F.max(F.col("action") == "drop").alias("_drop"))
    return rules.groupBy(F.col(key).alias(f"_key_{key}")).agg(*aggs)


def apply_overrides(df: DataFrame, overrides: DataFrame, columns: list[str], address_col: str, id_col: str,
                    by_address: bool = True, by_id: bool = True, drops: bool = True) -> DataFrame:
    """Apply hand corrections to ``df``.

    ``overrides`` rows are (fix_id, action, target_column, match_address, match_property_id,
    new_value). A 'set' rule writes new_value into target_column on every row whose address equals
    match_address exactly or whose id equals match_property_id; when several rules set one cell, the
    larger fix_id wins. A 'drop' rule removes every row of its id. Rules that match nothing do nothing.
    The rule tables hold one row per distinct match key; Spark picks the join by their size.
    """
    out = df
    hits = {c: [] for c in columns}
    if by_address:
        rules = overrides.filter(F.col("match_address").isNotNull() & (F.col("action") == "set"))
        lookup = _rule_columns(rules, "match_address", columns, with_drop=False)
        out = out.join(lookup, F.col(address_col) == F.col("_key_match_address"), "left")
        out = out.withColumnsRenamed({f"_set_{c}": f"_addr_{c}" for c in columns})
        for c in columns:
            hits[c].append(F.col(f"_addr_{c}"))
    if by_id:
        actions = ["set", "drop"] if drops else ["set"]
        rules = overrides.filter(F.col("match_property_id").isNotNull() & F.col("action").isin(actions))
        lookup = _rule_columns(rules, "match_property_id", columns, with_drop=drops)
        out = out.join(lookup, F.col(id_col) == F.col("_key_match_property_id"), "left")
        out = out.withColumnsRenamed({f"_set_{c}": f"_id_{c}" for c in columns})
        for c in columns:
            hits[c].append(F.col(f"_id_{c}"))
        if drops:
            out = out.filter(F.col("_drop").isNull() | ~F.col("_drop"))
    fixed = {}
    for c in columns:
        if not hits[c]:
            continue
        winner = hits[c][0] if len(hits[c]) == 1 else F.greatest(*hits[c])
        fixed[c] = F.when(winner.isNotNull(), winner["value"].cast(df.schema[c].dataType)).otherwise(F.col(c))
    return out.select(*[fixed.get(c, F.col(c)).alias(c) for c in df.columns])
