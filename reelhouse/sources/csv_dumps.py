"""Read the rental catalogue from headed CSV dumps with declared schemas.

Dumps follow the usual database export rules: fields holding commas,
double quotes or line breaks are quoted with inner quotes doubled, NULL is
an empty unquoted field (a quoted empty field is empty text), and lists
are written as ``{a,b}``.  The catalogue's tables are read with their
declared types, without a pass over the data; ``load_found_dumps`` loads any
other dump with the types that its values allow.  A malformed row stops the
load (``FAILFAST``) instead of shifting columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Declared column types of the dumped tables.
DUMP_SCHEMAS = {
    "category": "category_id int, name string, last_update timestamp_ntz",
    "film": (
        "film_id bigint, title string, description string, release_year int, language_id int, "
        "rental_duration int, rental_rate decimal(4,2), length int, replacement_cost decimal(5,2), "
        "rating string, special_features string, last_update timestamp_ntz"
    ),
    "film_category": "film_id bigint, category_id int, last_update timestamp_ntz",
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id int, last_update timestamp_ntz",
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, amount decimal(5,2), "
        "payment_date timestamp_ntz"
    ),
}

# Columns dumped as '{a,b}' list text.
LIST_COLUMNS = {"film": ("special_features",)}

# Never present in dumps: marks "no value" so quoted empty text stays text.
_NULL_MARK = "\u0001"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "mode": "FAILFAST",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_list(text) -> F.Column:
    """'{a,b}' -> ['a', 'b']; '{}' -> []; NULL stays NULL."""
    inner = F.regexp_replace(text, r"^\{|\}$", "")
    return F.when(text.isNull(), F.lit(None)).when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, ",")
    )


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table's dump (a file or a folder of part files)."""
    df = spark.read.options(**CSV_OPTIONS).schema(DUMP_SCHEMAS[table]).csv(path)
    for col in LIST_COLUMNS.get(table, ()):
        df = df.withColumn(col, parse_list(F.col(col)))
    return df


def load_dumps(spark: SparkSession, dump_dir: str, tables=tuple(DUMP_SCHEMAS)) -> dict[str, DataFrame]:
    """Read ``<dump_dir>/<table>.csv`` for every table and register each as a view."""
    loaded = {}
    for table in tables:
        df = read_dump(spark, f"{dump_dir.rstrip('/')}/{table}.csv", table)
        df.createOrReplaceTempView(table)
        loaded[table] = df
    return loaded


def dump_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_read, null_cells) of loaded tables, one aggregation each."""
    parts = []
    for name, df in tables.items():
        nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in df.columns])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells"))
            .select(F.lit(name).alias("table_name"), "rows_read", F.col("null_cells").cast("long"))
        )
    return reduce(DataFrame.unionByName, parts)


_WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
_NUMBER = r"\A-?(0|[1-9][0-9]*)([.][0-9]+)?\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"
_SQL_TYPES = {"long": "bigint", "date": "date", "timestamp": "timestamp_ntz", "text": "string"}


def _column_facts(name: str, position: int, cell: Column) -> Column:
    """What the filled cells of one column allow, as an aggregate of the whole column."""
    number = F.when(cell.rlike(_NUMBER), cell)
    whole = F.length(F.regexp_replace(F.regexp_extract(number, _NUMBER, 1), "^0$", ""))
    fraction = F.regexp_extract(number, _NUMBER, 2)
    fits = {
        "long": cell.rlike(_WHOLE) & cell.try_cast("bigint").isNotNull(),
        "decimal": number.isNotNull(),
        "date": cell.rlike(_DATE) & cell.try_cast("date").isNotNull(),
        "timestamp": cell.rlike(_TIMESTAMP) & cell.try_cast("timestamp_ntz").isNotNull(),
    }
    return F.struct(
        F.lit(name).alias("column_name"), F.lit(position).alias("position"), F.count(cell).alias("filled"),
        *[F.coalesce(F.bool_and(F.when(cell.isNotNull(), fit)), F.lit(False)).alias(kind) for kind, fit in fits.items()],
        F.max(whole).alias("whole_digits"), F.max(F.greatest(F.length(fraction) - 1, F.lit(0))).alias("scale"),
        F.max(F.greatest(F.length(F.rtrim(fraction, F.lit("0"))) - 1, F.lit(0))).alias("needed_scale"),
    )


def _chosen_type(facts: Row) -> tuple[str, str]:
    """The first type that keeps every value: its plain name and its SQL type."""
    for kind in ("long", "decimal", "date", "timestamp"):
        if facts[kind] and kind != "decimal":
            return kind, _SQL_TYPES[kind]
        if facts[kind] and facts.whole_digits + facts.needed_scale <= 38:
            return kind, f"decimal(38,{min(facts.scale, 38 - facts.whole_digits)})"
    return "text", _SQL_TYPES["text"]


def load_found_dumps(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Load every headed ``<name>.csv`` in a folder, whatever its columns, and register it as view ``<name>``.

    A column gets the first type that keeps all its filled cells: long,
    decimal (38 digits), date, timestamp, else text.  Numbers written with a
    leading zero, a plus sign, an exponent or white space stay text, and so
    does a column without filled cells.  All dumps are examined in one job.

    Returns (table_name, column_name, position, type, filled), a row per column.
    A folder without dumps gives no rows; a dump without a header is left out.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{dump_dir.rstrip('/')}/*.csv")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    texts, facts = {}, []
    for place in (status.getPath() for status in found):
        # Part files whose headers differ are an error, not shifted columns.
        table = spark.read.options(**CSV_OPTIONS, enforceSchema="false").csv(place.toString())
        if table.columns:
            name = place.getName().removesuffix(".csv")
            texts[name] = table
            cells = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
            columns = F.array(*[_column_facts(c, i + 1, cells[f"c{i}"]) for i, c in enumerate(table.columns)])
            facts.append(cells.agg(columns.alias("facts")).select(F.lit(name).alias("table_name"), F.inline("facts")))
    chosen: dict[str, list] = {name: [] for name in texts}
    report = []
    for row in reduce(DataFrame.unionByName, facts).orderBy("position").collect() if facts else []:  # one row per column
        kind, sql_type = _chosen_type(row)
        chosen[row.table_name].append((row.column_name, sql_type))
        report.append((row.table_name, row.column_name, row.position, kind, row.filled))
    for name, columns in chosen.items():
        typed = [F.col(_quoted(c)).cast(sql_type).alias(c) for c, sql_type in columns]
        texts[name].select(*typed).createOrReplaceTempView(_quoted(name))
    return spark.createDataFrame(report, "table_name string, column_name string, position int, type string, filled long")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
