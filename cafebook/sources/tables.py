"""Explicit schemas of the café tables and a reader that applies them.

Reading with a declared schema skips schema inference, fails loudly on a type
change, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CALENDAR_FIELDS = (
    "id string, site_id bigint, titre string, titre_en string, date string, "
    "heureDebut string, heureFin string, lieu string, lieu_en string, "
    "description string, description_en string, confirmationMail string, "
    "photos array<string>, photo_alt string, "
    "liens struct<facebook:string,instagram:string>, heure_debut string, "
    "heure_fin string, jour_semaine string, public string, categorie string"
)

SCHEMAS: dict[str, str] = {
    "calendar": CALENDAR_FIELDS + ", src_file string, src_pos bigint",
    "visits": (
        "session_id bigint, client_id bigint, site_id bigint, started_at timestamp, "
        "url string, stored_lang string, languages array<string>, language string, "
        "dismissed array<string>"
    ),
    "membership_attempts": (
        "attempt_id bigint, ts timestamp, prenom string, nom string, email string, "
        "telephone string, adresse string, annee_naissance string, website string, "
        "rgpd boolean"
    ),
    "memberships": (
        "id bigint, prenom string, nom string, email string, telephone string, "
        "adresse string, annee_naissance int, membre_ajoute boolean, created_at timestamp"
    ),
    "idea_attempts": (
        "attempt_id bigint, client_id bigint, ts timestamp, received_at timestamp, "
        "pseudo string, idee string, contact string, website string, insert_ok boolean"
    ),
    "ideas": (
        "id bigint, pseudo string, idee string, contact string, visible boolean, "
        "created_at timestamp"
    ),
    "suggestions": "id bigint, titre string, description string",
    "state_changes": "owner_id bigint, seq bigint, action string, key string, value string",
    "access_attempts": (
        "attempt_id bigint, session_id bigint, ts timestamp, code string, required int"
    ),
    "credentials": "level int, digest string",
    "messages": "key string, fr string, en string",
    "roster": "nom string, poles array<string>, titre string, photo string",
    "pages": "page_id bigint, url string, html string",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as Parquet under folder `root`, with its
    declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
