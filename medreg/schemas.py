"""Fixed layouts of the registry files and schemas of the stored tables.

Every registry field is text. The files carry no header, so fields bind by
position to the layouts below. Stored tables add ``updated_at`` (the ISO stamp
of the load that wrote the row); the five snapshot tables also start with a
surrogate ``id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BinaryType, LongType, StringType, StructField, StructType,
                               TimestampType)

# Tokens that the feed uses for a missing value. A field equal to one of these
# (or to the empty string) is stored as NULL.
NA_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Encoding of the published files.
FEED_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class TableSpec:
    """How one stored table is fed: its file, the file's field order, its key and load mode."""

    name: str
    source_file: str
    file_fields: tuple[str, ...]
    key: str
    mode: str  # "upsert" replaces rows by key; "replace" swaps the whole table

    @property
    def stored_fields(self) -> tuple[str, ...]:
        """Column order of the stored table, without ``id`` and ``updated_at``."""
        if self.mode == "upsert":
            rest = tuple(f for f in self.file_fields if f != self.key)
            return (self.key,) + rest
        return self.file_fields

    @property
    def key_position(self) -> int:
        """Position of the key in the file (upsert tables only)."""
        return self.file_fields.index(self.key)

    @property
    def schema(self) -> StructType:
        fields = []
        if self.mode == "replace":
            fields.append(StructField("id", LongType(), False))
        fields += [StructField(f, StringType(), True) for f in self.stored_fields]
        fields.append(StructField("updated_at", StringType(), True))
        return StructType(fields)


# Registry files and the field order of each, in the order a full refresh loads them.
SPECIALITES = TableSpec(
    "specialites", "CIS_bdpm.txt",
    ("cis", "denomination", "forme_pharma", "voies_admin", "statut_amm", "type_amm",
     "etat_commercialisation", "date_amm", "statut_bdm", "numero_autorisation_europeenne",
     "titulaire", "surveillance_renforcee"),
    "cis", "upsert")
PRESENTATIONS = TableSpec(
    "presentations", "CIS_CIP_bdpm.txt",
    ("cis", "cip7", "libelle", "statut_admin", "etat_commercialisation",
     "date_declaration_commercialisation", "cip13", "agrement_collectivites",
     "taux_remboursement", "prix_sans_honoraires", "prix_avec_honoraires", "prix_honoraires",
     "indications_remboursement"),
    "cip13", "upsert")
COMPOSITIONS = TableSpec(
    "compositions", "CIS_COMPO_bdpm.txt",
    ("cis", "designation_elem_pharma", "code_substance", "denomination_substance", "dosage",
     "ref_dosage", "nature_composant", "numero_liaison"),
    "id", "replace")
GENERIQUES = TableSpec(
    "generiques", "CIS_GENER_bdpm.txt",
    ("id_groupe", "libelle_groupe", "cis", "type_generique", "numero_tri"),
    "id", "replace")
ALERTES = TableSpec(
    "alertes", "CIS_InfoImportantes.txt",
    ("cis", "type_info", "lien_html"),
    "id", "replace")
SMR = TableSpec(
    "smr", "CIS_HAS_SMR_bdpm.txt",
    ("cis", "code_dossier_has", "motif_evaluation", "date_avis_commission", "valeur_smr",
     "libelle_smr"),
    "id", "replace")
ASMR = TableSpec(
    "asmr", "CIS_HAS_ASMR_bdpm.txt",
    ("cis", "code_dossier_has", "motif_evaluation", "date_avis_commission", "valeur_asmr",
     "libelle_asmr"),
    "id", "replace")

SOURCES: tuple[TableSpec, ...] = (SPECIALITES, PRESENTATIONS, COMPOSITIONS, GENERIQUES, ALERTES,
                                  SMR, ASMR)
BY_TABLE = {s.name: s for s in SOURCES}
BY_FILE = {s.source_file: s for s in SOURCES}
CHILD_TABLES = ("presentations", "compositions", "generiques", "alertes", "smr", "asmr")

SCRAPE_LOG_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("table_name", StringType(), False),
    StructField("rows_inserted", LongType(), False),
    StructField("status", StringType(), False),
    StructField("message", StringType(), True),
    StructField("executed_at", StringType(), False),
])

STORED_SCHEMAS: dict[str, StructType] = {s.name: s.schema for s in SOURCES}
STORED_SCHEMAS["scrape_log"] = SCRAPE_LOG_SCHEMA
STORE_TABLES = tuple(STORED_SCHEMAS)

FEED_LINES_SCHEMA = StructType([
    StructField("snapshot", StringType(), False),
    StructField("source_file", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", BinaryType(), False),
    StructField("landed_at", TimestampType(), False),
])
