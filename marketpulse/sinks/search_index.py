"""A search table of sold products: keyword searches and their pages without the
change log.

``rows`` holds the sale rows, in folders by day and by a hash of the product's
name. ``grams`` lists, for every piece of one to three characters, the names that
hold it. A search intersects the lists of its terms' pieces, tests the few names
that are left exactly, and opens only the folders of those names.

Rows are added in batches. If a sale is added again with other values, a note
beside the old row says that it is gone; the latest of both counts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.operators import rolling
from marketpulse.operators.activity import as_date
from marketpulse.session import materialize
from marketpulse.sinks import keyed_table as K

COLUMNS = {"order_detail_id": "string", "sku_name": "string", "user_id": "string", "sku_price": "decimal(18,2)", "dt": "date"}
PARTS = 8  # folders per day, and folders of pieces; more of them make a small day's writing slow
LONGEST = 3  # characters of a piece
ID_CHARS = 6  # sales whose ids begin with the same characters are counted together


def part_of(text: str | Column) -> Column:
    return F.pmod(F.hash(text), F.lit(PARTS))


def pieces(text: Column, length: Column) -> Column:
    """Every ``length`` neighbouring characters of ``text``."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - length + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, length))


def stored_sales(spark: SparkSession, path: str, but: str = "query=/batch=") -> DataFrame:
    """The sale rows that count, with their ``part``; without those of batch ``but``."""
    schema = ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    query, batch = (part.split("=")[1] for part in but.split("/"))
    versions = K.read_all(spark, f"{path}/rows", f"{schema}, gone boolean, part int, {K.WRITTEN} bigint, query string, batch string")
    latest = Window.partitionBy("dt", "part", "order_detail_id").orderBy(F.col(K.WRITTEN).desc(), "gone")
    return (versions.where((F.col("query") != query) | (F.col("batch") != batch))
            .withColumn("_n", F.row_number().over(latest)).where("_n = 1 and not gone").select(*COLUMNS, "part"))


def add_sales(spark: SparkSession, sales: DataFrame, path: str, batch_name: str) -> None:
    """Add sale rows (one per ``order_detail_id``) that are new or have changed. A
    batch that is added again under its name changes nothing."""
    row = lambda of, gone: F.struct(*[F.col(f"{of}{c}").alias(c) for c in COLUMNS], F.lit(gone).alias("gone"))
    new = sales.select(*[F.col(c).cast(t) for c, t in COLUMNS.items()])
    old = stored_sales(spark, path, batch_name).select("order_detail_id", F.struct(*COLUMNS).alias("_old"))
    changed = (new.join(old, "order_detail_id", "left").where(~F.struct(*COLUMNS).eqNullSafe(F.col("_old")))
               .select(F.inline(F.array_compact(F.array(row("", False), F.when(F.col("_old").isNotNull(), row("_old.", True)))))))
    changed = materialize(changed)
    names = changed.where("not gone and sku_name is not null").select("sku_name").distinct()
    of_lengths = F.concat(*[pieces(F.lower("sku_name"), F.lit(n)) for n in range(1, LONGEST + 1)])
    grams = names.select("sku_name", F.explode(F.array_distinct(of_lengths)).alias("gram"))
    K.append(grams.withColumn("part", part_of("gram")), f"{path}/grams", ["part"], batch_name)
    K.append(changed.withColumn("part", part_of("sku_name")), f"{path}/rows", ["dt", "part"], batch_name)


def matching_names(spark: SparkSession, path: str, keywords: Sequence[str]) -> DataFrame:
    """(keyword, sku_name) for names that hold every space-separated term of a
    keyword, ignoring case. Keywords without a term are left out."""
    asked = spark.createDataFrame([(k,) for k in dict.fromkeys(keywords)], "keyword string")
    terms = F.transform(F.filter(F.split("keyword", " "), lambda t: t != ""), F.lower)
    of_term = lambda t: pieces(t, F.least(F.char_length(t), F.lit(LONGEST)))
    asked = asked.select("keyword", terms.alias("terms")).withColumn(
        "grams", F.array_distinct(F.flatten(F.transform("terms", of_term))))
    wanted = asked.select("keyword", "terms", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    parts = [r[0] for r in wanted.select(part_of("gram")).distinct().collect()]  # at most PARTS
    lists = K.read_all(spark, f"{path}/grams", "sku_name string, gram string, part int").where(F.col("part").isin(parts))
    return (lists.join(wanted, "gram").groupBy("keyword", "terms", "n", "sku_name")
            .agg(F.count_distinct("gram").alias("found")).where("found = n")
            .where(F.forall("terms", lambda t: F.contains(F.lower("sku_name"), t))).select("keyword", "sku_name"))


def search(spark: SparkSession, path: str, keywords: Sequence[str], day=None) -> DataFrame:
    """The sale rows that match each keyword, of ``day`` or of all days. A keyword
    without a term matches every row."""
    sales = stored_sales(spark, path)
    if day is not None:
        sales = sales.where(F.col("dt") == as_date(day))
    names = materialize(matching_names(spark, path, keywords))
    parts = [r[0] for r in names.select(part_of("sku_name")).distinct().collect()]  # at most PARTS
    hits = sales.where(F.col("part").isin(parts)).join(names, "sku_name").select("keyword", *COLUMNS)
    every = [F.lit(k) for k in dict.fromkeys(keywords) if not k.strip(" ")]
    return hits.unionByName(sales.select(F.explode(F.array(*every)).alias("keyword"), *COLUMNS)) if every else hits


def number_hits(hits: DataFrame, id_chars: int = ID_CHARS) -> DataFrame:
    """Add ``rn``, a hit's position among those of its keyword and day by
    ``order_detail_id``. Ranges of ids are numbered apart and then shifted."""
    group = F.concat_ws("\0", "keyword", F.col("dt").cast("string"))
    return rolling.prefix_scan(
        hits.withColumn("_group", group), "_group", ["order_detail_id"], F.left("order_detail_id", F.lit(id_chars)),
        F.lit(1).cast("bigint"), F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own, "rn").drop("_group")


def search_page(spark: SparkSession, path: str, day, keyword: str, page: int, size: int, id_chars: int = ID_CHARS) -> DataFrame:
    """Hits ``(page-1)*size+1 .. page*size`` of a day, with position and total.
    Counts per range of ids tell where the page begins, so only the ranges that it
    touches are sorted, however deep it lies."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    skip, first_chars = (page - 1) * size, F.left("order_detail_id", F.lit(id_chars))
    hits = search(spark, path, [keyword], day)
    counts = hits.groupBy(first_chars.alias("ids")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("ids", "n", F.sum("n").over(Window.orderBy("ids")).alias("upto"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    touched = counts.where((F.col("upto") > skip) & (F.col("upto") - F.col("n") < skip + size)).orderBy("ids").collect()  # at most ``size``
    before, total = (touched[0].upto - touched[0].n, touched[0].total) if touched else (skip, 0)
    rows = (hits.where(first_chars.isin([r.ids for r in touched])).select("order_detail_id", "sku_name", "user_id", "sku_price")
            .orderBy("order_detail_id").offset(skip - before).limit(size))
    rn = F.row_number().over(Window.orderBy("order_detail_id")) + F.lit(skip)
    return rows.select("*", rn.cast("bigint").alias("rn"), F.lit(total).cast("bigint").alias("total"))
