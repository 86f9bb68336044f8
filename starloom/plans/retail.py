"""The retail order star: five dimensions and one order-line fact.

``full_reload`` rebuilds every table into a new version of a versioned store
and publishes it with a single commit, so a failure leaves the previous
version readable and a rerun on unchanged input gives identical tables.
``retail_star`` builds the star once per Spark application and input folder
and serves the stored tables to every report.  Reports that need only members,
or totals that can be taken before lines multiply, stop at ``retail_dimensions``
or ``retail_lines``; the fact is written when the first report asks for it.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starloom.operators.calendars import dim_date
from starloom.operators.dimensions import DimensionSpec, build_dimension
from starloom.operators.facts import DEFAULT_BROADCAST_ROWS, Lookup, measured_bytes, member_lists, swap_keys
from starloom.operators.keys import combination_keys
from starloom.sources.store import VersionedStore, new_version_id, shared_root
from starloom.sources.tables import input_key, order_extract

DIM_SHIP_MODE = DimensionSpec(
    name="dim_ship_mode",
    key="ship_mode_sk",
    columns=(("ship_mode", "ship_mode"),),
    lookup=(("ship_mode", "ship_mode"),),
    order=("ship_mode",),
    required=("ship_mode",),
)
DIM_GEOG = DimensionSpec(
    name="dim_geog",
    key="geog_sk",
    columns=(
        ("country", "country"),
        ("region", "region"),
        ("state", "state"),
        ("city", "city"),
        ("postal_code", "postal_code"),
    ),
    lookup=(("postal_code", "postal_code"), ("city", "city")),
    order=("country", "postal_code", "city", "state", "region"),
    required=("postal_code", "city"),
)
DIM_PRODUCT = DimensionSpec(
    name="dim_product",
    key="product_sk",
    columns=(
        ("product_id", "product_id"),
        ("product_name", "product_name"),
        ("product_category", "category"),
        ("product_sub_category", "sub_category"),
    ),
    lookup=(("product_id", "product_id"), ("product_name", "product_name")),
    order=("product_id", "product_name", "product_category", "product_sub_category"),
    required=("product_id", "product_name"),
)
DIM_CUSTOMER = DimensionSpec(
    name="dim_customer",
    key="customer_sk",
    columns=(
        ("customer_id", "customer_id"),
        ("customer_name", "customer_name"),
        ("customer_segment", "segment"),
    ),
    lookup=(("customer_id", "customer_id"),),
    order=("customer_id", "customer_name", "customer_segment"),
    required=("customer_id",),
)
DIMENSIONS = (DIM_SHIP_MODE, DIM_GEOG, DIM_PRODUCT, DIM_CUSTOMER)

LOOKUPS = (
    Lookup("dim_customer", "customer_sk", "customer_sk", (("customer_id", "customer_id"),)),
    Lookup(
        "dim_product",
        "product_sk",
        "product_sk",
        (("product_id", "product_id"), ("product_name", "product_name")),
    ),
    Lookup("dim_ship_mode", "ship_mode_sk", "ship_mode_sk", (("ship_mode", "ship_mode"),)),
    Lookup("dim_geog", "geog_sk", "geog_sk", (("postal_code", "postal_code"), ("city", "city"))),
    Lookup("dim_date", "date_sk", "order_date_sk", (("order_date", "date_value"),)),
)

# Natural lookup key of each dimension, in the order it is written as text.
LOOKUP_KEYS = {
    "dim_ship_mode": ("ship_mode",),
    "dim_geog": ("postal_code", "city"),
    "dim_product": ("product_id", "product_name"),
    "dim_customer": ("customer_id",),
    "dim_date": ("date_value",),
}

# Foreign keys of the fact: (constraint, fact column, parent table, parent key).
RELATIONSHIPS = (
    ("fk_fact_customer", "customer_sk", "dim_customer", "customer_sk"),
    ("fk_fact_product", "product_sk", "dim_product", "product_sk"),
    ("fk_fact_ship_mode", "ship_mode_sk", "dim_ship_mode", "ship_mode_sk"),
    ("fk_fact_geog", "geog_sk", "dim_geog", "geog_sk"),
    ("fk_fact_date", "order_date_sk", "dim_date", "date_sk"),
)

FACT_COLUMNS = [
    "fact_sk",
    "row_id",
    "order_id",
    "customer_sk",
    "product_sk",
    "ship_mode_sk",
    "geog_sk",
    "order_date_sk",
    "ship_date",
    "sales",
    "qty",
    "discount",
    "profit",
]
# Key order of the fact: row_id, then every other column so that rows tying on
# all of them are identical and the table is the same whichever key they get.
FACT_ORDER = FACT_COLUMNS[1:]

STAR_TABLES = ("dim_ship_mode", "dim_geog", "dim_product", "dim_customer", "dim_date", "fact_order_item")


def storable() -> Column:
    """Whether a line's discount fits the fact's column, which holds rates below 10."""
    return F.coalesce(F.abs(F.round("discount", 2)) < 10, F.lit(True))


def fact_lines(
    staging: DataFrame,
    dims: dict[str, DataFrame],
    dim_rows: dict[str, int] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    dim_sizes: dict[str, int] | None = None,
    lookups: tuple[Lookup, ...] = LOOKUPS,
) -> DataFrame:
    """Order lines with surrogate keys, before fact keys are assigned; lines that the fact cannot store are left out."""
    keyed = swap_keys(staging.where(storable()), dims, lookups, dim_rows, broadcast_rows, dim_sizes)
    return keyed.select(
        "row_id",
        "order_id",
        "customer_sk",
        "product_sk",
        "ship_mode_sk",
        "geog_sk",
        "order_date_sk",
        F.to_date("ship_date").alias("ship_date"),
        "sales",
        F.col("quantity").alias("qty"),
        F.col("discount").cast(DecimalType(3, 2)).alias("discount"),
        "profit",
    )


# Lookups that may find several members; a day is in the calendar once.
MULTIPLYING = tuple(x for x in LOOKUPS if x.dimension != "dim_date")


def member_tables(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions with one row per lookup key, for ``fact_lines`` that hold arrays of members."""
    return dims | {x.dimension: member_lists(dims[x.dimension], x) for x in MULTIPLYING}


def keyed_fact(lines: DataFrame, scratch: str, start: int = 1) -> tuple[DataFrame, int]:
    """The fact of lines that hold arrays of members: one row per combination, keyed in FACT_ORDER.

    They stay single until the fact is written, as a customer known under many names multiplies them.
    """
    return stored_fact(stored_lines(lines, scratch), scratch, start)


def stored_lines(lines: DataFrame, scratch: str) -> DataFrame:
    """Lines with their lookups done, written once: ordering them samples range bounds and would run the lookups twice."""
    lines.write.mode("errorifexists").parquet(f"{scratch}/lines")
    return lines.sparkSession.read.schema(lines.schema).parquet(f"{scratch}/lines")


def stored_fact(lines: DataFrame, scratch: str, start: int = 1) -> tuple[DataFrame, int]:
    """The keyed fact of ``stored_lines``, and its number of rows."""
    return combination_keys(lines, [x.fact_key for x in MULTIPLYING], FACT_ORDER, 2, "fact_sk", scratch, start)


@dataclass
class Star:
    """A loaded star: staging plus the stored dimensions and fact.

    ``lines`` are the fact's order lines before they multiply: one row each, with arrays of members.
    """

    staging: DataFrame
    tables: dict[str, DataFrame]
    rows: dict[str, int] = field(default_factory=dict)
    version: str | None = None
    store: VersionedStore | None = None
    sizes: dict[str, int] = field(default_factory=dict)
    lines: DataFrame | None = None

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_order_item"]

    def dim(self, name: str) -> DataFrame:
        return self.tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def _write(star: Star, name: str, df: DataFrame, fail_after: str | None = None) -> DataFrame:
    """Store a table in the star's version."""
    out = star.store.write(star.version, name, df)
    if fail_after == name:
        raise RuntimeError(f"load stopped after writing {name}")
    return out


def new_star(staging: DataFrame, store: VersionedStore, fail_after: str | None = None) -> Star:
    """The five dimensions, written to a new version that is not committed yet."""
    star = Star(staging, {}, {}, new_version_id(), store)

    def one_dimension(spec: DimensionSpec) -> tuple[str, DataFrame, int, int]:
        dim, n = build_dimension(staging, spec, scratch=f"{_scratch(star)}/{spec.name}")
        stored = _write(star, spec.name, dim, fail_after)
        return spec.name, stored, n, measured_bytes(stored)

    def calendar() -> tuple[str, DataFrame, int, int]:
        stored = _write(star, "dim_date", dim_date(staging), fail_after)
        return "dim_date", stored, stored.count(), measured_bytes(stored)

    # The dimensions are independent small jobs; submitting them together lets
    # Spark run their stages side by side.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS) + 1) as pool:
        futures = [pool.submit(one_dimension, spec) for spec in DIMENSIONS] + [pool.submit(calendar)]
        for f in futures:
            name, df, n, size = f.result()
            star.tables[name], star.rows[name], star.sizes[name] = df, n, size
    return star


def _scratch(star: Star) -> str:
    return f"{star.store.root}/v={star.version}/_scratch"


def add_lines(star: Star, distinct: bool = False) -> None:
    """Look up the members of every order line; with ``distinct`` exact duplicate staging rows count once."""
    source = star.staging.distinct() if distinct else star.staging
    lines = fact_lines(source, member_tables(star.tables), star.rows, dim_sizes=star.sizes)
    star.lines = stored_lines(lines, f"{_scratch(star)}/fact_order_item")


def add_fact(
    star: Star, extras: dict[str, Callable[[Star], DataFrame]] | None = None, fail_after: str | None = None
) -> None:
    """Write the fact, the lines it cannot store and any ``extras``, then commit the star's version."""
    fact, n = stored_fact(star.lines, f"{_scratch(star)}/fact_order_item")
    star.tables["fact_order_item"] = _write(star, "fact_order_item", fact, fail_after)
    star.rows["fact_order_item"] = n
    _write(star, "refused_lines", star.staging.where(~storable()), fail_after)
    for name, make in (extras or {}).items():
        star.tables[name] = _write(star, name, make(star), fail_after)
    star.store.commit(star.version, [*star.tables, "refused_lines"])


def full_reload(
    staging: DataFrame,
    store: VersionedStore,
    extras: dict[str, Callable[[Star], DataFrame]] | None = None,
    distinct: bool = False,
    fail_after: str | None = None,
) -> Star:
    """Rebuild all six star tables (and any ``extras`` derived from them) as one new version.

    The version is committed only after every table is written; on any error
    nothing is committed, the previous version stays current and the error is
    re-raised.  Lines that the fact cannot store go to the table ``refused_lines``.
    ``fail_after`` names a table after which to raise, to exercise that path.
    """
    star = new_star(staging, store, fail_after)
    add_lines(star, distinct)
    add_fact(star, extras, fail_after)
    return star


def open_star(staging: DataFrame, store: VersionedStore, version: str | None = None) -> Star:
    """The committed star of a store (latest version unless one is named)."""
    version = version or store.current_version()
    tables = {t: store.read(t, version) for t in STAR_TABLES}
    return Star(staging, tables, {}, version, store)


_STARS: dict[tuple[str, str, str], Star] = {}
_LOCK = threading.RLock()


def store_for(spark: SparkSession, input_dir: str, kind: str = "star") -> VersionedStore:
    """The store of one input folder under the shared folder of this application."""
    tag = hashlib.sha1(input_key(input_dir).encode()).hexdigest()[:16]
    app = spark.sparkContext.applicationId
    return VersionedStore(spark, f"{shared_root(spark)}/starloom/{app}/{kind}_{tag}")


def loaded_star(spark: SparkSession, input_dir: str) -> Star | None:
    """The star that reports of this application read, if it has been built."""
    with _LOCK:
        star = _STARS.get((spark.sparkContext.applicationId, input_key(input_dir), "star"))
        return star if star is not None and "fact_order_item" in star.tables else None


def retail_dimensions(spark: SparkSession, input_dir: str) -> Star:
    """The retail star with its dimensions at least, for reports that read no order line."""
    key = (spark.sparkContext.applicationId, input_key(input_dir), "star")
    with _LOCK:
        if key not in _STARS:
            _STARS[key] = new_star(order_extract(spark, input_dir), store_for(spark, input_dir))
        return _STARS[key]


def retail_lines(spark: SparkSession, input_dir: str) -> Star:
    """The retail star with its dimensions and ``lines`` at least, for totals taken before lines multiply."""
    with _LOCK:
        star = retail_dimensions(spark, input_dir)
        if star.lines is None:
            _extend(spark, input_dir, add_lines)
        return star


def _extend(spark: SparkSession, input_dir: str, add: Callable[[Star], None]) -> None:
    """Add to the star; if that fails, the next report starts a new version."""
    key = (spark.sparkContext.applicationId, input_key(input_dir), "star")
    star = _STARS.pop(key)
    add(star)
    _STARS[key] = star


def retail_star(spark: SparkSession, input_dir: str) -> Star:
    """The retail star over ``<input_dir>/order_extract.parquet``, built once per application."""
    with _LOCK:
        star = retail_lines(spark, input_dir)
        if "fact_order_item" not in star.tables:
            _extend(spark, input_dir, add_fact)
        return star


def reload_star(spark: SparkSession, input_dir: str, extras: dict[str, Callable[[Star], DataFrame]] | None = None) -> Star:
    """Rebuild the star from what the input folder holds now; from then on every report of this application reads it."""
    star = full_reload(order_extract(spark, input_dir), store_for(spark, input_dir), extras)
    with _LOCK:
        _STARS[spark.sparkContext.applicationId, input_key(input_dir), "star"] = star
    return star


def retail_star_distinct(spark: SparkSession, input_dir: str) -> Star:
    """The star whose fact counts exact duplicate staging rows once."""
    key = (spark.sparkContext.applicationId, input_key(input_dir), "distinct")
    with _LOCK:
        star = _STARS.get(key)
        if star is None:
            store = store_for(spark, input_dir, "distinct")
            star = full_reload(order_extract(spark, input_dir), store, distinct=True)
            _STARS[key] = star
        return star


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one job's own tables."""
    return f"{shared_root(spark)}/starloom/{spark.sparkContext.applicationId}/{purpose}_{uuid.uuid4().hex[:12]}"


# The same star written in SQL (DuckDB dialect) over the landed ``order_extract``
# table: the independent statement of what the Spark build must produce.
RETAIL_STAR_SQL = """
WITH dim_ship_mode AS (
  SELECT CAST(row_number() OVER (ORDER BY ship_mode) AS BIGINT) AS ship_mode_sk, ship_mode
  FROM (SELECT DISTINCT ship_mode FROM order_extract WHERE ship_mode IS NOT NULL)
),
dim_geog AS (
  SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, postal_code NULLS FIRST, city NULLS FIRST,
                                 state NULLS FIRST, region NULLS FIRST) AS BIGINT) AS geog_sk,
         country, region, state, city, postal_code
  FROM (SELECT DISTINCT country, region, state, city, postal_code FROM order_extract
        WHERE postal_code IS NOT NULL AND city IS NOT NULL)
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST,
                                 product_category NULLS FIRST, product_sub_category NULLS FIRST) AS BIGINT)
           AS product_sk,
         product_id, product_name, product_category, product_sub_category
  FROM (SELECT DISTINCT product_id, product_name, category AS product_category,
               sub_category AS product_sub_category
        FROM order_extract WHERE product_id IS NOT NULL AND product_name IS NOT NULL)
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST,
                                 customer_segment NULLS FIRST) AS BIGINT) AS customer_sk,
         customer_id, customer_name, customer_segment
  FROM (SELECT DISTINCT customer_id, customer_name, segment AS customer_segment
        FROM order_extract WHERE customer_id IS NOT NULL)
),
date_bounds AS (
  SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_extract
),
date_days AS (
  SELECT lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
  FROM date_bounds WHERE lo IS NOT NULL
),
dim_date AS (
  SELECT CAST(date_diff('day', lo, d) + 1 AS BIGINT) AS date_sk, d AS date_value,
         CAST(day(d) AS INTEGER) AS day,
         CAST(floor((dayofyear(d) + dayofweek(CAST(date_trunc('year', d) AS DATE)) - 1) / 7) + 1 AS INTEGER)
           AS week,
         CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year
  FROM date_days
),
fact_lines AS (
  SELECT s.row_id, s.order_id, c.customer_sk, p.product_sk, m.ship_mode_sk, g.geog_sk,
         d.date_sk AS order_date_sk, CAST(s.ship_date AS DATE) AS ship_date, s.sales,
         s.quantity AS qty, CAST(s.discount AS DECIMAL(3,2)) AS discount, s.profit
  FROM order_extract s
  JOIN dim_customer c ON s.customer_id = c.customer_id
  JOIN dim_product p ON s.product_id = p.product_id AND s.product_name = p.product_name
  JOIN dim_ship_mode m ON s.ship_mode = m.ship_mode
  JOIN dim_geog g ON s.postal_code = g.postal_code AND s.city = g.city
  JOIN dim_date d ON s.order_date = d.date_value
),
fact_order_item AS (
  SELECT CAST(row_number() OVER (ORDER BY row_id NULLS FIRST, order_id NULLS FIRST, customer_sk, product_sk,
                                 ship_mode_sk, geog_sk, order_date_sk, ship_date NULLS FIRST,
                                 sales NULLS FIRST, qty NULLS FIRST, discount NULLS FIRST,
                                 profit NULLS FIRST) AS BIGINT) AS fact_sk, *
  FROM fact_lines
)
"""

DIM_SHIP_MODE_SQL = RETAIL_STAR_SQL + "SELECT * FROM dim_ship_mode"
DIM_GEOG_SQL = RETAIL_STAR_SQL + "SELECT * FROM dim_geog"
DIM_PRODUCT_SQL = RETAIL_STAR_SQL + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = RETAIL_STAR_SQL + "SELECT * FROM dim_customer"
DIM_DATE_SQL = RETAIL_STAR_SQL + "SELECT * FROM dim_date"
FACT_ORDER_ITEM_SQL = RETAIL_STAR_SQL + "SELECT * FROM fact_order_item"
FACT_ORDER_ITEM_DISTINCT_SQL = FACT_ORDER_ITEM_SQL.replace(
    "  FROM order_extract s\n  JOIN dim_customer",
    "  FROM (SELECT DISTINCT * FROM order_extract) s\n  JOIN dim_customer",
)
