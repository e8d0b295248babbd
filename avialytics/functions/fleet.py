"""Aircraft figures: fuel burn, tank size, fuel price and maker names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kerosene price in roubles per litre: about 39 roubles per kg at the start of 2017,
# converted with 1.25 litres per kg.
FUEL_PRICE_R_PER_L = 39 / 1.25

# Fuel figures per aircraft code: (litres burnt per km, tank size in litres).
# SU9: 1864 l/h over 830 km/h, times 1.25; 733: 2600 l/h over 807 km/h.
# Any other code has no figures and counts as burning nothing.
FUEL_SPECS: dict[str, tuple[float, int]] = {
    "SU9": (1864 / 830 * 1.25, 15805),
    "733": (2600 / 807, 20102),
}

# Maker names recognised in model text, as used by the fleet questions.
MAKERS: tuple[str, ...] = ("Boeing", "Sukhoi Superjet", "Airbus")

_REGEX_SPECIAL = set("\\.^$|?*+()[]{}")


def _case(code: Column, values: Mapping[str, object], default: object) -> Column:
    expr = None
    for key, value in values.items():
        expr = F.when(code == key, F.lit(value)) if expr is None else expr.when(code == key, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def fuel_l_km(code: Column, specs: Mapping[str, tuple[float, int]] = FUEL_SPECS) -> Column:
    """Litres per km for an aircraft code; 0.0 for codes without figures.
    Codes compare exactly."""
    return _case(code, {k: float(v[0]) for k, v in specs.items()}, 0.0).cast("double")


def fuel_tank_l(code: Column, specs: Mapping[str, tuple[float, int]] = FUEL_SPECS) -> Column:
    """Tank size in litres for an aircraft code; 0 for codes without figures."""
    return _case(code, {k: int(v[1]) for k, v in specs.items()}, 0).cast("bigint")


def escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal inside a Java or RE2 pattern."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def maker_pattern(makers: Sequence[str] = MAKERS) -> str:
    """A pattern whose group 1 is the maker named last in the text.

    The greedy prefix backtracks from the end, so the alternative that starts last
    wins: 'Sukhoi Superjet 100LR (ex-Boeing lease)' is a Boeing by this rule.
    """
    return "(?s)^.*(" + "|".join(escape_regex(m) for m in makers) + ")"


def maker_of(model: Column, makers: Sequence[str] = MAKERS) -> Column:
    """Maker named in ``model`` (case-sensitive), null when none is named."""
    if not makers:
        return F.lit(None).cast("string")
    pattern = maker_pattern(makers)
    return F.when(model.rlike(pattern), F.regexp_extract(model, pattern, 1))
