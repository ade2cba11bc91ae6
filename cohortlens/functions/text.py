"""Column functions over the raw cell texts of the exports.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and run where the data lies.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import config

ColumnOrName = Column | str

WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_text(c: ColumnOrName, null_texts: Sequence[str] = config.NULL_TEXTS) -> Column:
    """The cell text, or null when it is one of the texts that mean "no value"."""
    c = _col(c)
    return F.when(~c.isin(*null_texts), c)


def trim_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def id_text(c: ColumnOrName) -> Column:
    """An id cell: null for "no value" texts, else trimmed."""
    return trim_ws(cell_text(c))


def int_text(c: ColumnOrName) -> Column:
    """Trimmed text read as an integer: an optional minus sign and digits only, else null."""
    t = trim_ws(cell_text(c))
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("int"))


def first_match(c: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Label of the first rule whose token the text contains (case-sensitive); null if none."""
    c = _col(c)
    out = None
    for token, label in rules:
        cond = c.contains(token)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def classify_center(name: ColumnOrName, rules: Iterable[tuple[str, str]] = config.CENTER_RULES) -> Column:
    """Centre of an export, from its directory name alone."""
    return first_match(name, rules)


def classify_organ(path: ColumnOrName, rules: Iterable[tuple[str, str]] = config.ORGAN_RULES) -> Column:
    """Organ of a file, from its path inside the export."""
    return first_match(path, rules)


def clean_name(c: ColumnOrName) -> Column:
    """snake_case form of a column name: '_' between a lower- and an upper-case letter, then lower case."""
    return F.lower(F.regexp_replace(_col(c), r"([a-z])([A-Z])", "$1_$2"))


def form_label(form: ColumnOrName, labels: Iterable[tuple[str, str]] = config.FORM_LABELS) -> Column:
    """Display label of a form: '_Reci' becomes 'Reci', '_' a space, then the fixed labels apply."""
    base = F.regexp_replace(F.regexp_replace(_col(form), "_Reci", "Reci"), "_", " ")
    out = None
    for token, label in labels:
        cond = base.contains(token)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return base if out is None else out.otherwise(base)


def position_of(header: ColumnOrName, name: str) -> Column:
    """1-based position of the first header entry equal to name; 0 when absent or the header is null."""
    return F.coalesce(F.array_position(_col(header), F.lit(name)), F.lit(0)).cast("int")


def position_where(header: ColumnOrName, predicate) -> Column:
    """1-based position of the first header entry for which predicate holds; 0 when none."""
    flags = F.transform(_col(header), lambda h: F.coalesce(predicate(h), F.lit(False)))
    return F.coalesce(F.array_position(flags, F.lit(True)), F.lit(0)).cast("int")


def patient_position(header: ColumnOrName, prefix: str = config.PATIENT_PREFIX) -> Column:
    """Position of the patient column: the first header name starting with the prefix."""
    return position_where(header, lambda h: h.startswith(prefix))


def cell_at(cells: ColumnOrName, pos: ColumnOrName) -> Column:
    """Cell at a 1-based position; null for position 0 or past the end of the line."""
    pos = _col(pos).cast("int")
    return F.when(pos > 0, F.try_element_at(_col(cells), pos))


def parse_number(c: ColumnOrName) -> Column:
    """Digits with an optional decimal comma or point as a number; null for any other text."""
    t = trim_ws(_col(c))
    return F.when(t.rlike(r"^[0-9]+(?:[.,][0-9]+)?$"), F.replace(t, F.lit(","), F.lit(".")).try_cast("double"))
