"""Column expressions that read the free-text fields of job accounting records.

* Job scripts: the software modules loaded by ``module load`` lines.
* Host lists of the form ``node/cores+node/cores``: host names, and the cores on
  each host, where cores are comma lists of numbers and inclusive ranges
  (``r03n007/0-3,8-11``).

All of it is built-in string, regex and higher-order array functions, so the
parsing runs in the JVM next to the scan instead of in a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters treated as white space when trimming fields: the ASCII spaces, tabs,
# line breaks, vertical tab and form feed.
WHITESPACE = " \t\n\r\u000b\f"

# A load line: optional leading spaces or tabs, the literal command, then the rest
# of the line.  Only a line feed ends a line; a carriage return before it is
# white space and disappears when the rest is tokenised.
_LOAD_LINE = r"(?md)^[ \t]*module load(.*)$"
# Tokens are separated by white space or by a further 'module load' on the line.
_TOKEN_SEP = r"module load|[ \t\n\u000b\f\r]+"


def trim_ws(c: Column) -> Column:
    """Trim white space (not only spaces) from both ends of a string."""
    return F.btrim(c, F.lit(WHITESPACE))


def module_tokens(script: Column) -> Column:
    """Modules a job script loads, in line order with repeats; null for a null script.

    Lines count when, after leading spaces and tabs, they begin with
    ``module load`` (case-sensitive); commented-out lines and other ``module``
    commands do not.  Each token after the command is one module, so a line such
    as ``module load d; module load e # why`` gives ``d;``, ``e``, ``#``, ``why``.
    """
    rests = F.regexp_extract_all(script, F.lit(_LOAD_LINE), 1)
    tokens = F.flatten(F.transform(rests, lambda r: F.split(r, _TOKEN_SEP)))
    return F.filter(tokens, lambda t: t != F.lit(""))


def host_names(hostlist: Column) -> Column:
    """Host names of a host list in order with repeats; null for a null list.

    Each ``+``-separated piece gives the text before its first ``/`` (or the whole
    piece); empty names are dropped, so an empty list gives no hosts.
    """
    names = F.transform(F.split(hostlist, "[+]"), lambda p: F.substring_index(p, "/", 1))
    return F.filter(names, lambda h: h != F.lit(""))


def host_core_ranges(hostlist: Column) -> Column:
    """Array of ``struct(host, lo, hi)``, one per item of the core lists in a host list.

    A piece is ``host/cores`` with a non-empty host; ``cores`` is a comma list of
    items ``n`` or ``lo-hi`` (digits only, ``lo <= hi``).  Pieces without ``/``,
    malformed items and descending ranges give nothing; the other items of the
    same piece still count.  Repeats are kept.
    """
    def piece_ranges(piece: Column) -> Column:
        slash = F.instr(piece, "/")
        host = F.substring_index(piece, "/", 1)
        items = F.split(F.substring(piece, slash + 1, F.length(piece)), ",")

        def item_range(item: Column) -> Column:
            lo_txt, hi_txt = (F.regexp_extract(item, r"^([0-9]+)(?:-([0-9]+))?$", group) for group in (1, 2))
            lo = lo_txt.try_cast("int")
            hi = F.when(hi_txt == "", lo).otherwise(hi_txt.try_cast("int"))
            return F.struct(host.alias("host"), lo.alias("lo"), hi.alias("hi"))

        return F.filter(F.transform(items, item_range), lambda r: (slash > 0) & (r["host"] != "") & (r["lo"] <= r["hi"]))

    return F.flatten(F.transform(F.split(hostlist, "[+]"), piece_ranges))


def host_core_pairs(hostlist: Column) -> Column:
    """Array of ``struct(host, core)``, one per core of :func:`host_core_ranges`.

    The array holds every core; :func:`host_core_rows` has no such row.
    """
    return F.flatten(F.transform(host_core_ranges(hostlist), lambda r: F.transform(
        F.sequence(r["lo"], r["hi"]), lambda core: F.struct(r["host"].alias("host"), core.alias("core")))))


def host_core_rows(df: DataFrame, carry: Sequence[str], hostlist: str = "hostlist", block: int = 10_000) -> DataFrame:
    """One row per core a host list names: the columns ``carry``, then ``host`` and ``core``.

    Ranges are cut into blocks of ``block`` cores before they are listed, so a
    mistyped range such as ``0-999999999`` never becomes one huge array.
    """
    ranges = df.select(*carry, F.inline(host_core_ranges(F.col(hostlist))))
    starts = F.sequence(F.col("lo").cast("long"), F.col("hi").cast("long"), F.lit(block).cast("long"))
    blocks = ranges.select(*carry, "host", "hi", F.explode(starts).alias("_at"))
    last = F.least(F.col("_at") + (block - 1), F.col("hi").cast("long"))
    return blocks.select(*carry, "host", F.explode(F.sequence(F.col("_at").cast("int"), last.cast("int"))).alias("core"))
