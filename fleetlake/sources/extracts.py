"""Raw table definitions and the mappings from their columns to cleaned, typed fields.

Each extract declares its raw schema and its fields. A field pairs one raw column with one cleaning
rule, so all jobs share the same definition of fields such as ``status_contrato`` or ``placa``::

    Contracts.read(spark, bronze_dir).current("status_contrato", "valor_fipe")
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetlake.functions import rules
from fleetlake.functions.dates import utc_day
from fleetlake.functions.parsing import parse_date, parse_money
from fleetlake.functions.text import (
    clean,
    digits,
    is_non_empty,
    lowered,
    model_name,
    person_name,
    plate_key,
    title,
    token,
)
from fleetlake.operators.latest import latest_by
from fleetlake.sources import csv_files
from fleetlake.sources.files import Folder, fingerprint
from fleetlake.sources.tables import Table

LOAD_TIME = "ingested_at"

# Fields that track the progress of a tracker order.
STEP_DATES = ("data_envio", "data_entrega", "data_instalacao")
ORDER_STATUSES = ("status_envio", "status_instalacao", "termo_assinado")
# Installer prices for light and heavy vehicles.
PRICES = ("preco_padrao", "preco_pesados")


class SchemaError(ValueError):
    """Raised when a raw table is missing a required column."""


def _schema(names: str, **types: DataType) -> StructType:
    """Build a schema from whitespace-separated column names. Types default to string."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


class Extract:
    """The rows of one raw table, validated against its declared schema.

    Pass ``bronze_dir`` only when the DataFrame is the full, unfiltered table at that location.
    """

    name: ClassVar[str]
    schema: ClassVar[StructType]
    fields: ClassVar[Mapping[str, tuple[str, Callable[[Column | str], Column]]]] = {}
    key: ClassVar[str]

    def __init__(self, df: DataFrame, bronze_dir: str | None = None):
        actual_types = {column.name: column.dataType for column in df.schema}
        if missing := [name for name in self.schema.names if name not in actual_types]:
            raise SchemaError(
                f"The raw table {self.name} lacks the columns: {', '.join(missing)}"
            )
        casts = {
            c.name: F.col(c.name).cast(c.dataType)
            for c in self.schema
            if actual_types[c.name] != c.dataType
        }
        self.rows = df.withColumns(casts) if casts else df
        self._bronze_dir = bronze_dir

    @classmethod
    def locate(cls, spark: SparkSession, bronze_dir: str) -> str:
        """Return the table's file or directory path: ``<name>.parquet``, falling back to ``<name>.csv``."""
        folder = Folder(spark, bronze_dir)
        for entry in (f"{cls.name}.parquet", f"{cls.name}.csv"):
            if folder.has(entry):
                return f"{bronze_dir}/{entry}"
        raise FileNotFoundError(
            f"{bronze_dir} holds neither {cls.name}.parquet nor {cls.name}.csv"
        )

    @classmethod
    def read(cls, spark: SparkSession, bronze_dir: str) -> Self:
        """Read the full table."""
        path = cls.locate(spark, bronze_dir)
        df = (
            csv_files.read_csv(spark, path, cls.schema)
            if path.endswith(".csv")
            else spark.read.parquet(path)
        )
        return cls(df, bronze_dir)

    @classmethod
    def stream(
        cls, spark: SparkSession, bronze_dir: str, files_per_batch: int | None = None
    ) -> Self:
        """Read the table as a file stream with the declared schema, picking up new files as they arrive."""
        stem, _, file_format = cls.locate(spark, bronze_dir).rpartition(".")
        options = csv_files.read_options() if file_format == "csv" else {}
        if files_per_batch:
            options["maxFilesPerTrigger"] = str(files_per_batch)
        reader = (
            spark.readStream.format(file_format)
            .schema(cls.schema)
            .options(**options, recursiveFileLookup="true")
        )
        # A literal path must be a directory, whereas a glob pattern can also match a single file.
        return cls(reader.load(f"{stem}.{{{file_format}}}"))

    @classmethod
    def store_current(cls, spark: SparkSession, bronze_dir: str) -> DataFrame:
        """Write a snapshot of the raw rows selected by :meth:`current`, with a fingerprint of the source files."""
        checksum = fingerprint(spark, cls.locate(spark, bronze_dir))
        df = (
            cls.read(spark, bronze_dir)
            .current(*(f"raw_{column}" for column in cls.schema.names))
            .drop(cls.key)
        )
        return Table(spark, bronze_dir, f"{cls.name}_current").replace(
            df.toDF(*cls.schema.names), source=checksum
        )

    @classmethod
    def source_of(cls, name: str) -> str:
        """Return a field's source column name. The load time and ``raw_<column>`` refer directly to raw columns."""
        return cls.fields[name][0] if name in cls.fields else name.removeprefix("raw_")

    @classmethod
    def field(cls, name: str) -> Column:
        """Return the expression that derives a field from the raw columns."""
        transform = cls.fields[name][1] if name in cls.fields else F.col
        return transform(cls.source_of(name))

    @classmethod
    def order(cls, *names: str) -> list[str]:
        """Return the raw columns to order by when selecting the latest row.

        All rows in a load share one load time, so the other columns break ties from left to
        right. Columns after the last requested field cannot affect the requested values, so
        they are pruned to avoid reading and shuffling them.
        """
        tiebreakers = [column for column in cls.schema.names if column != LOAD_TIME]
        positions = [
            tiebreakers.index(source) + 1
            for source in map(cls.source_of, names)
            if source != LOAD_TIME
        ]
        return [LOAD_TIME, *tiebreakers[: max(positions, default=len(tiebreakers))]]

    def where(self, condition: Column) -> Self:
        """Filter the raw rows by a condition."""
        return type(self)(self.rows.where(condition))

    def having(self, *names: str) -> Self:
        """Filter to raw rows where all the given fields are neither null nor empty."""
        df = self.rows
        for name in names:
            df = df.where(is_non_empty(self.field(name)))
        return type(self)(df)

    def loaded(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Self:
        """Filter to raw rows with a load time between ``since`` (inclusive) and ``before`` (exclusive)."""
        df = self.rows.where(F.col(LOAD_TIME) >= since) if since else self.rows
        return type(self)(df.where(F.col(LOAD_TIME) < before) if before else df)

    def select(self, *names: str) -> DataFrame:
        """Select the given fields from every row."""
        return self.rows.select(self._named(*names))

    def latest_by(
        self, keys: str | Mapping[str, Column], *names: str, **aggregates: Column
    ) -> DataFrame:
        """Return the given fields of the latest row per key, plus any aggregates over that key's raw rows.

        ``keys`` is a field name or a mapping of aliases to expressions over the raw columns. The
        selected fields are cleaned only after deduplication.
        """
        keys = {keys: self.field(keys)} if isinstance(keys, str) else keys
        temp_keys = {f"_{name}": key for name, key in keys.items()}
        latest_df = latest_by(
            self.rows.withColumns(temp_keys),
            list(temp_keys),
            self.order(*names),
            **aggregates,
        )
        return latest_df.select(
            *(F.col(f"_{name}").alias(name) for name in keys),
            *self._named(*names),
            *aggregates,
        )

    def current(self, *names: str, **aggregates: Column) -> DataFrame:
        """Return the latest row per plate or installer name, excluding rows with a null or empty key."""
        if not aggregates and (snapshot := self._stored_current()):
            return snapshot.select(self.key, *names)
        return self.having(self.key).latest_by(self.key, *names, **aggregates)

    def first_day(self) -> Column:
        """Return the earliest load date as a scalar subquery."""
        return utc_day(self.rows.agg(F.min(LOAD_TIME)).scalar())

    def last_day(self) -> Column:
        """Return the latest load date as a scalar subquery. Reports use it as their as-of date."""
        return utc_day(self.rows.agg(F.max(LOAD_TIME)).scalar())

    def _stored_current(self) -> Self | None:
        """Return the :meth:`store_current` snapshot if it exists and the source files are unchanged."""
        if not self._bronze_dir:
            return None
        spark = self.rows.sparkSession
        table = Table(spark, self._bronze_dir, f"{self.name}_current")
        is_fresh = table.exists and table.notes["source"] == fingerprint(
            spark, self.locate(spark, self._bronze_dir)
        )
        return type(self)(table.read()) if is_fresh else None

    def _named(self, *names: str) -> list[Column]:
        # Aliasing the load time to its own name would prevent shuffle reuse across union branches.
        return [
            F.col(name) if name == LOAD_TIME else self.field(name).alias(name)
            for name in names
        ]


class Contracts(Extract):
    """Contract extracts. Each row is a snapshot of a member, a vehicle and their contract at load time."""

    name = "associados"
    schema = _schema(
        "cpf associado dt_nascimento telefone email estado cidade placa chassi marca modelo "
        "ano_de_fabricacao valor_fipe linha dt_contrato situacao ingested_at",
        ano_de_fabricacao=IntegerType(),
        ingested_at=TimestampType(),
    )
    fields = {
        "cpf": ("cpf", digits),
        "nome_associado": ("associado", person_name),
        "dt_nascimento": ("dt_nascimento", parse_date),
        "telefone": ("telefone", digits),
        "email": ("email", lowered),
        "uf": ("estado", clean),
        "cidade": ("cidade", title),
        "placa": ("placa", plate_key),
        "chassi": ("chassi", token),
        "stated_brand": ("marca", rules.stated_brand),
        "known_brand": ("marca", rules.known_brand),
        "modelo": ("modelo", model_name),
        "model_token": ("modelo", token),
        "ano_fabricacao": ("ano_de_fabricacao", F.col),
        "valor_fipe": ("valor_fipe", parse_money),
        "linha_veiculo": ("linha", rules.vehicle_line),
        "data_contrato": ("dt_contrato", parse_date),
        "status_contrato": ("situacao", clean),
    }
    key = "placa"


class FleetLog(Extract):
    """The logistics log. Each row records the state of one vehicle's tracker order after a step."""

    name = "base_frota"
    schema = _schema(
        "placa imei_aparelho empresa_rastreamento auto_eletrica_compativel valor_instalacao dt_envio dt_entrega "
        "dt_instalacao status_envio status_instalacao termo_assinado cidade uf ingested_at",
        ingested_at=TimestampType(),
    )
    fields = {
        "placa": ("placa", plate_key),
        "imei": ("imei_aparelho", digits),
        "empresa": ("empresa_rastreamento", clean),
        "nome_instalador": ("auto_eletrica_compativel", clean),
        "logged_price": ("valor_instalacao", parse_money),
        "data_envio": ("dt_envio", parse_date),
        "data_entrega": ("dt_entrega", parse_date),
        "data_instalacao": ("dt_instalacao", parse_date),
        "status_envio": ("status_envio", clean),
        "status_instalacao": ("status_instalacao", clean),
        "termo_assinado": ("termo_assinado", clean),
        "cidade": ("cidade", title),
        "uf": ("uf", clean),
    }
    key = "placa"


class Installers(Extract):
    """The installer list. A new row is added whenever an installer's prices change."""

    name = "instaladores"
    schema = _schema(
        "instalador cidade uf telefone atende_leves atende_pesados valor_leves valor_pesados parceiro_azimute "
        "ingested_at",
        ingested_at=TimestampType(),
    )
    fields = {
        "nome_instalador": ("instalador", clean),
        "cidade_base": ("cidade", title),
        "uf": ("uf", clean),
        "contato": ("telefone", digits),
        "atende_pesados": ("atende_pesados", rules.says_yes),
        "preco_padrao": ("valor_leves", parse_money),
        "preco_pesados": ("valor_pesados", parse_money),
        "empresa_credenciada": ("parceiro_azimute", rules.accreditation),
    }
    key = "nome_instalador"


class BrandKeywords(Extract):
    """The lookup table that maps keywords in the model text to brands."""

    name = "ref_marcas"
    schema = _schema("palavra_chave marca_normalizada")
    fields = {
        "keyword": ("palavra_chave", token),
        "label": ("marca_normalizada", lambda brand: F.translate(brand, "-", " ")),
    }

    def dictionary(self) -> DataFrame:
        """Return the distinct ``keyword`` and brand (``label``) pairs, dropping rows with nulls."""
        return self.select("keyword", "label").dropna().distinct()


class DeliveredLines(Extract):
    """Numbered lines of delivered CSV files, each tagged with its target raw table."""

    name = "linhas_csv"
    schema = _schema(
        "id_arquivo num_linha origem texto", id_arquivo=LongType(), num_linha=LongType()
    )
    line_key = ("id_arquivo", "num_linha")


RAW_TABLES = (Contracts, FleetLog, Installers, BrandKeywords)
