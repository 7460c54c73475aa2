"""The fitted preparation of model inputs, as a Spark SQL statement.

Clip rules, training medians and modes, winsor bounds and one-hot levels are
fitted on the training rows, then written into one ``SQLTransformer``
statement.  It becomes the first stage of the saved ``PipelineModel``, so
scoring applies exactly the training preparation and nothing is refitted.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from churnwise.functions.columns import level_suffix
from churnwise.operators import prep as PR

PREFIX = "prep_"


def _lit(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(value))


@dataclass
class Preparation:
    numeric: list[str] = field(default_factory=list)
    ordinal: list[str] = field(default_factory=list)
    one_hot: dict[str, list[str]] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, int | None] = field(default_factory=dict)
    bounds: dict[str, list[float | None]] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """Model feature names, in vector order."""
        hot = [f"{c}_{level_suffix(v)}" for c, levels in self.one_hot.items() for v in levels]
        return [*self.numeric, *self.ordinal, *hot]

    def expressions(self) -> list[str]:
        """SQL expression of every prepared feature, aliased prep_<feature>."""
        out = []
        for c in self.numeric:
            expr = f"CAST(`{c}` AS DOUBLE)"
            rule = PR.clip_rule(c)
            if rule:
                lo, hi = rule
                if lo is not None:
                    expr = f"CASE WHEN {expr} < {_lit(lo)} THEN {_lit(lo)} ELSE {expr} END"
                if hi is not None:
                    expr = f"CASE WHEN {expr} > {_lit(hi)} THEN {_lit(hi)} ELSE {expr} END"
            if c in self.bounds:
                lo, hi = self.bounds[c]
                if lo is not None:
                    expr = f"CASE WHEN {expr} < {_lit(lo)} THEN {_lit(lo)} ELSE {expr} END"
                if hi is not None:
                    expr = f"CASE WHEN {expr} > {_lit(hi)} THEN {_lit(hi)} ELSE {expr} END"
            fill = self.medians.get(c)
            expr = f"coalesce({expr}, {_lit(fill if fill is not None else 0.0)})"
            out.append(f"{expr} AS `{PREFIX}{c}`")
        codes = {dst: (src, mapping) for src, (dst, mapping) in PR.ORDINAL_MAPS.items()}
        for c in self.ordinal:
            if c in codes:
                src, mapping = codes[c]
                cases = " ".join(f"WHEN {_lit(k)} THEN {v}" for k, v in mapping.items())
                base = f"CAST(CASE `{src}` {cases} END AS DOUBLE)"
            else:
                base = f"CAST(`{c}` AS DOUBLE)"
            fill = self.modes.get(c)
            out.append(f"coalesce({base}, {_lit(fill if fill is not None else 0.0)}) AS `{PREFIX}{c}`")
        for c, levels in self.one_hot.items():
            for v in levels:
                out.append(f"CASE WHEN `{c}` = {_lit(v)} THEN 1.0 ELSE 0.0 END AS `{PREFIX}{c}_{level_suffix(v)}`")
        return out

    def transformer(self) -> SQLTransformer:
        return SQLTransformer(statement="SELECT *, " + ", ".join(self.expressions()) + " FROM __THIS__")

    def prepared_columns(self) -> list[str]:
        return [f"{PREFIX}{f}" for f in self.features]

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Preparation":
        return Preparation(**json.loads(text))


def fit_preparation(train: DataFrame, roles: dict[str, str]) -> Preparation:
    """Fit fills, bounds and levels on training rows (clip rules applied first)."""
    types = dict((f.name, f.dataType.simpleString()) for f in train.schema.fields)
    numeric = [c for c, r in roles.items() if r == "numeric"]
    # Two-valued text without an ordinal map cannot be cast to a code: it is left out.
    ordinal_src = [c for c, r in roles.items() if r == "ordinal"
                   and (c in PR.ORDINAL_MAPS or types.get(c) != "string")]
    one_hot_cols = [c for c, r in roles.items() if r == "one_hot"]
    ordinal = [PR.ORDINAL_MAPS[c][0] if c in PR.ORDINAL_MAPS else c for c in ordinal_src]
    clipped = PR.clip_by_rule(train, numeric)
    rest = [c for c in clipped.columns if c not in PR.ORDINAL_MAPS]
    coded = clipped.select(*rest, *PR.ordinal_codes())
    limits = {c: v for c, v in PR.WINSOR_LIMITS.items() if c in numeric}
    medians, bounds = PR.medians_and_bounds(clipped, numeric, limits)
    modes = {r["column_name"]: r["fill_value"] for r in PR.modes(coded, ordinal).collect()}
    levels = PR.one_hot_levels(train, one_hot_cols)
    return Preparation(numeric=numeric, ordinal=ordinal, one_hot=levels, medians=medians, modes=modes,
                       bounds=bounds)
