"""Retail invoice lines: typing, revenue per stock code, daily revenue and chunk messages.

``line_no`` is the file order.  The producer sends the file in ten-row
chunks as column-keyed JSON; chunk ``c`` holds rows ``10c .. 10c + 9`` of
the file, numbered from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from eventide.functions.times import parse_pattern
from eventide.operators.ordered import sequence_numbers, time_chunk
from eventide.operators.records import pack_columns, unpack_columns
from eventide.sources.tables import read_table

CHUNK_ROWS = 10
LINE_BLOCK = 1 << 20
INVOICE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
PACKED = StructType([
    StructField("Invoice", StringType()), StructField("StockCode", StringType()),
    StructField("Description", StringType()), StructField("Quantity", LongType()),
    StructField("InvoiceDate", StringType()), StructField("Price", DoubleType()),
    StructField("customer_id", LongType()), StructField("Country", StringType()),
])


def retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retail invoice lines in file order."""
    return read_table(spark, data_dir, "retail_lines")


def line_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", F.col("Quantity") * F.col("Price"))


def typed_lines(df: DataFrame) -> DataFrame:
    """Parsed invoice time, cancellation flag and line revenue; text kept as read."""
    t = line_revenue(df)
    return t.select("line_no", "Invoice", "StockCode", "Description", "Quantity",
                    parse_pattern(F.col("InvoiceDate"), INVOICE_TIME_PATTERN).alias("invoice_time"),
                    "Price", "revenue", "customer_id", "Country",
                    F.col("Invoice").startswith("C").alias("cancelled"))


def retail_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines: parsed time, cancellation flag and line revenue."""
    return typed_lines(retail_lines(spark, data_dir))


def stock_totals(df: DataFrame) -> DataFrame:
    t = line_revenue(df).where(F.col("StockCode").isNotNull())
    return t.groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity"),
                                      F.sum("revenue").alias("revenue"))


def stock_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock code over the whole file: lines, quantity and revenue."""
    return stock_totals(retail_lines(spark, data_dir))


def daily_revenue(typed: DataFrame) -> DataFrame:
    t = typed.where(F.col("invoice_time").isNotNull())
    return (t.groupBy(F.to_date("invoice_time").alias("day"), "Country")
            .agg(F.count_distinct("Invoice").alias("invoices"), F.count(F.lit(1)).alias("lines"),
                 F.count_if("cancelled").alias("cancelled_lines"), F.sum("revenue").alias("revenue")))


def retail_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice day and country: invoices, lines, cancellations and revenue."""
    return daily_revenue(typed_lines(retail_lines(spark, data_dir)))


def file_rows(df: DataFrame, size: int = CHUNK_ROWS) -> DataFrame:
    """Number rows from 0 in line order and assign each its ``size``-row chunk."""
    n = sequence_numbers(df, ["line_no"], time_chunk("line_no", LINE_BLOCK), out="row_no")
    return n.withColumn("chunk_id", F.floor(F.col("row_no") / F.lit(size)).cast("long"))


def chunk_revenue(df: DataFrame, size: int = CHUNK_ROWS) -> DataFrame:
    """Revenue per stock code within each chunk; no running total across chunks."""
    rows = line_revenue(file_rows(df, size)).where(F.col("StockCode").isNotNull())
    return rows.groupBy("chunk_id", "StockCode").agg(F.sum("revenue").alias("revenue"))


def retail_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per stock code within each ten-row chunk of the file, as the producer sends them."""
    return chunk_revenue(retail_lines(spark, data_dir))


def chunk_messages(df: DataFrame, size: int = CHUNK_ROWS) -> DataFrame:
    """One column-keyed JSON message per chunk: ``{column: {row_no: value}}``."""
    rows = file_rows(df, size)
    return pack_columns(rows, ["chunk_id"], "row_no", [f.name for f in PACKED.fields])


def retail_chunk_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ten lines packed into one column-keyed JSON message."""
    return chunk_messages(retail_lines(spark, data_dir))


def retail_chunk_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-keyed chunk messages unpacked back into retail rows."""
    msgs = chunk_messages(retail_lines(spark, data_dir))
    return unpack_columns(msgs, "message", PACKED, "row_no", carry=["chunk_id"])


def bought_together(df: DataFrame, best: int = 10) -> DataFrame:
    """Each product's companions that share the most invoices with it, the best ones first.

    Cancelled lines and returns don't count, nor do repeated lines of an invoice.  Every two products of an invoice
    are counted once, in one order, and added up before they are shuffled, so what travels is bounded by the pairs
    of products on sale and not by the invoices.
    """
    sold = df.where(~F.col("Invoice").startswith("C") & (F.col("Quantity") > 0)).select("Invoice", "StockCode").distinct()
    sizes = sold.groupBy("StockCode").agg(F.count("*").alias("baskets"))
    other = sold.withColumnRenamed("StockCode", "companion")
    pairs = sold.join(other, "Invoice").where("StockCode < companion").groupBy("StockCode", "companion").agg(F.count("*").alias("together"))
    both = pairs.select(F.explode(F.array(F.struct("StockCode", "companion"), F.struct(F.col("companion").alias("StockCode"),
                        F.col("StockCode").alias("companion")))).alias("pair"), "together").select("pair.*", "together")
    rated = both.join(sizes.select(F.col("StockCode").alias("companion"), F.col("baskets").alias("others")), "companion")
    order = Window.partitionBy("StockCode").orderBy(F.desc("together"), "others", "companion")
    total = sold.select(F.count_distinct("Invoice")).scalar()
    return (rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(sizes, "StockCode")
            .select("StockCode", "rank", "companion", "together", "baskets",
                    (F.col("together") * total / F.col("baskets") / F.col("others")).alias("lift")))


def retail_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often bought in the same invoice as each product."""
    return bought_together(retail_lines(spark, data_dir))


# Reference SQL (DuckDB) over views named after the tables.

LINES_TYPED_SQL = """
SELECT line_no, Invoice, StockCode, Description, Quantity,
       try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS invoice_time, Price, Quantity * Price AS revenue,
       customer_id, Country, starts_with(Invoice, 'C') AS cancelled
FROM retail_lines
"""

STOCK_TOTALS_SQL = """
SELECT StockCode, count(*) AS lines, sum(Quantity) AS quantity, sum(Quantity * Price) AS revenue
FROM retail_lines WHERE StockCode IS NOT NULL GROUP BY StockCode
"""

DAILY_REVENUE_SQL = f"""
WITH t AS ({LINES_TYPED_SQL})
SELECT CAST(invoice_time AS DATE) AS day, Country, count(DISTINCT Invoice) AS invoices, count(*) AS lines,
       count(*) FILTER (WHERE cancelled) AS cancelled_lines, sum(revenue) AS revenue
FROM t WHERE invoice_time IS NOT NULL GROUP BY CAST(invoice_time AS DATE), Country
"""

CHUNK_REVENUE_SQL = """
WITH n AS (SELECT *, (row_number() OVER (ORDER BY line_no) - 1) // 10 AS chunk_id FROM retail_lines)
SELECT chunk_id, StockCode, sum(Quantity * Price) AS revenue FROM n WHERE StockCode IS NOT NULL
GROUP BY chunk_id, StockCode
"""

CHUNK_UNPACK_SQL = """
WITH n AS (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS row_no FROM retail_lines)
SELECT row_no // 10 AS chunk_id, row_no, Invoice, StockCode, Description, Quantity, InvoiceDate, Price,
       customer_id, Country
FROM n
"""

BOUGHT_TOGETHER_SQL = """
WITH sold AS (SELECT DISTINCT Invoice, StockCode FROM retail_lines WHERE Invoice NOT LIKE 'C%' AND Quantity > 0),
     sizes AS (SELECT StockCode, count(*) AS baskets FROM sold GROUP BY StockCode),
     pairs AS (SELECT a.StockCode, b.StockCode AS companion, count(*) AS together
               FROM sold a JOIN sold b ON a.Invoice = b.Invoice AND a.StockCode <> b.StockCode GROUP BY ALL)
SELECT p.StockCode, CAST(row_number() OVER (PARTITION BY p.StockCode ORDER BY together DESC, c.baskets, companion) AS INT) AS rank,
       companion, together, s.baskets, together * (SELECT count(DISTINCT Invoice) FROM sold) / s.baskets / c.baskets AS lift
FROM pairs p JOIN sizes s ON p.StockCode = s.StockCode JOIN sizes c ON p.companion = c.StockCode
QUALIFY rank <= 10
"""
