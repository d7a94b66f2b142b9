"""Parse one content body (ECML as XML or JSON) into its manifest media and
stage children, as a JSON document.

A body must parse as a whole; otherwise the result is null.  This is the
per-row part of the body jobs; Spark does all counting and joining.
"""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDF so Python workers need not import the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BODY_SCHEMA = ("struct<media: array<struct<id: string, type: string, src: string, asset_id: string>>, "
               "stages: bigint, plugins: map<string, bigint>>")


def _xml(body: str):
    root = ET.fromstring(body)
    media = []
    for man in root.findall("manifest"):
        for m in man.findall("media"):
            aid = m.get("asset_id") or m.get("assetId")
            media.append({"id": m.get("id"), "type": m.get("type"), "src": m.get("src"), "asset_id": aid})
    stages = root.findall("stage")
    plugins: dict[str, int] = {}
    for st in stages:
        for child in st:
            plugins[child.tag] = plugins.get(child.tag, 0) + 1
    return {"media": media, "stages": len(stages), "plugins": plugins}


def _json(body: str):
    doc = json.loads(body)
    theme = doc.get("theme", doc) if isinstance(doc, dict) else None
    if not isinstance(theme, dict):
        raise ValueError("no theme object")
    manifest = theme.get("manifest") or {}
    raw = manifest.get("media") if isinstance(manifest, dict) else None
    if isinstance(raw, dict):
        raw = [raw]
    media = []
    for m in raw or []:
        if isinstance(m, dict):
            aid = m.get("assetId") or m.get("asset_id") or m.get("id")
            media.append({"id": m.get("id"), "type": m.get("type"), "src": m.get("src"),
                          "asset_id": None if aid is None else str(aid)})
    stages = theme.get("stage") or []
    if isinstance(stages, dict):
        stages = [stages]
    plugins: dict[str, int] = {}
    for st in stages:
        if not isinstance(st, dict):
            continue
        for k, v in st.items():
            if isinstance(v, list):
                n = sum(1 for x in v if isinstance(x, dict))
            elif isinstance(v, dict):
                n = 1
            else:
                continue
            if n:
                plugins[k] = plugins.get(k, 0) + n
    return {"media": media, "stages": len(stages), "plugins": plugins}


def parse_body_text(body: str | None) -> str | None:
    if body is None:
        return None
    text = body.strip()
    try:
        if text.startswith("<"):
            return json.dumps(_xml(text))
        if text.startswith("{"):
            return json.dumps(_json(text))
    except (ET.ParseError, ValueError, TypeError, AttributeError):
        return None
    return None


@pandas_udf(StringType())
def _parse_body(bodies: pd.Series) -> pd.Series:
    return bodies.map(parse_body_text)


def parse_body(body: Column) -> Column:
    """Typed struct of a body's media, stage count and stage children by
    element name; null when the body does not parse."""
    return F.from_json(_parse_body(body), BODY_SCHEMA)
