"""Property owners who are recorded under several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import components
from tessera.plans.housing import sales
from tessera.sources import materialize, run_folder


def typing_slips(text: Column) -> Column:
    """Keys that two texts share exactly if one typing error turns one into the other.

    The error adds, omits or replaces one character or swaps two neighbours; digits
    are never typing errors. ``whole`` marks the text itself, which only meets texts
    with one character more.
    """
    size = F.length(text)
    char = lambda i: F.substring(text, i, F.lit(1))
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))
    typed = lambda *chars: ~F.concat(*chars).rlike(r"\p{Nd}")
    row = lambda kind, at, key, whole: F.struct(F.lit(kind).alias("kind"), at.cast("int").alias("at"), key.alias("key"), F.lit(whole).alias("whole"))
    places = F.filter(F.sequence(F.lit(1), size), lambda i: typed(char(i)))
    pairs = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i > 0) & typed(char(i), char(i + 1)) & (char(i) != char(i + 1)))
    swapped = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.least(char(i), char(i + 1)),
                                 F.greatest(char(i), char(i + 1)), F.substring(text, i + 2, size))
    return F.concat(
        F.array(row("added", F.lit(0), text, True)),
        F.transform(places, lambda i: row("added", F.lit(0), cut(i), False)),
        F.transform(places, lambda i: row("replaced", i, cut(i), True)),
        F.transform(pairs, lambda i: row("swapped", i, swapped(i), True)))


def alike_names(names: DataFrame) -> DataFrame:
    """Add ``owner``, one value for all names of ``owner_name`` that are alike, directly or through others.

    Names are alike if they have the same words in any order, or if their words
    in the written order differ by one typing error. Names meet on shared keys
    and each links to the smallest name there, so no pairs are tried.
    """
    words = F.transform(F.regexp_extract_all("owner_name", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    spelled = names.withColumns({"_written": F.array_join(words, " "), "_sorted": F.array_join(F.array_sort(words), " ")})
    keys = spelled.where("_written <> ''").select("_sorted", "_written").distinct() \
        .select("_sorted", F.inline(typing_slips(F.col("_written"))))
    # Texts that lack one character of a key's text are no spellings of each other, unless the text itself is a name.
    key = ["kind", "at", "key"]
    hubs = keys.groupBy(*key).agg(F.min(F.when(F.col("whole"), F.col("_sorted"))).alias("_hub"), F.count("*").alias("_n")) \
        .where("_hub is not null and _n > 1")
    links = keys.join(hubs, key).select("_sorted", "_hub").distinct()
    roots = components(links, "_sorted", "_hub").select(F.col("node").alias("_sorted"), "root")
    # A name without words belongs to nobody else.
    owner = F.coalesce("root", F.nullif(F.col("_sorted"), F.lit("")), "owner_name")
    return spelled.join(roots, "_sorted", "left").select(*names.columns, owner.alias("owner"))


def owner_name_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of an owner's name with the owner's standard name, so that holdings can be counted per owner.

    The standard name is the spelling with most sales, of equals the first in code-point order.
    """
    counted = sales(spark, root).where("owner_name is not null").groupBy("owner_name").agg(F.count("*").alias("n_sales"))
    named = materialize(spark, alike_names(counted), run_folder(spark, "owner-names"))
    owners = named.groupBy("owner").agg(F.min_by("owner_name", F.struct(-F.col("n_sales"), "owner_name")).alias("standard_name"),
                                        F.count("*").alias("n_spellings"))
    return named.join(owners, "owner").select("owner_name", "standard_name", "n_spellings", "n_sales")
