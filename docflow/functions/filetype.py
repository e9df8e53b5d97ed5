"""File type detection of a fetched response, as one ordered CASE.

The cheap tests (byte prefix, content type, URL suffix) run first; the sniff
for an HTML document decodes the bytes only for rows that every earlier
branch left undecided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docflow.functions.urls import url_path

#: File extensions the pipeline stores; anything else is refused.
SUPPORTED_EXTENSIONS = ("pdf", "doc", "docx", "html")

#: Content type stored when a response did not declare one.
DEFAULT_CONTENT_TYPES = {
    "pdf": "application/pdf",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "doc": "application/msword",
    "html": "text/html",
    "bin": "application/octet-stream",
}

_PDF_MAGIC = bytearray(b"%PDF")
#: An HTML document after optional leading ASCII whitespace (bytes read as Latin-1).
_HTML_SNIFF = r"(?i)^[ \t\n\r\x0B\f]*<(!doctype html|html)"


def content_type_base(ct: Column) -> Column:
    """Media type before the first ``;``, lower-cased, not trimmed; null stays null."""
    return F.lower(F.substring_index(ct, ";", 1))


#: Bytes of a document read to decide how it starts.
SNIFF_BYTES = 1024
#: Characters of the longest start tested for (``<!doctype html``).
_LONGEST_START = 14


def starts_like(raw: Column, pattern: str, decode, blank: str) -> Column:
    """``pattern`` (anchored at the start) holds for the decoded bytes.

    Only the first :data:`SNIFF_BYTES` bytes are decoded and tested. A
    document whose head is all (or nearly all) leading ``blank`` characters is
    tested whole, so the answer is always that of the full document, while a
    large pdf is never decoded just to look at its first characters.
    """
    head = decode(F.substring(raw, 1, SNIFF_BYTES))
    rest = F.regexp_replace(head, rf"^{blank}+", "")
    cut = (F.length(rest) < _LONGEST_START) & (F.length(raw) > SNIFF_BYTES)
    return F.when(cut, decode(raw).rlike(pattern)).otherwise(head.rlike(pattern))


def looks_like_html(raw: Column) -> Column:
    """Bytes start, after ASCII whitespace and ignoring case, with an HTML tag."""
    return starts_like(raw, _HTML_SNIFF, lambda b: F.decode(b, "ISO-8859-1"), r"[ \t\n\r\x0B\f]")


def detect_extension(raw: Column, content_type: Column, document_url: Column) -> Column:
    """File extension of the stored source: pdf, docx, doc, html or bin.

    Without a document link the detail page itself is the source (html).
    With one, the first rule that holds wins: PDF magic or a pdf type; a
    wordprocessingml type or ``.docx``; ``application/msword`` or ``.doc``;
    an html type or ``.html``/``.htm``; sniffed HTML bytes; else bin.
    """
    ct = F.coalesce(content_type_base(content_type), F.lit(""))
    path = F.lower(url_path(document_url))
    has_doc = document_url.isNotNull() & (document_url != "")
    return (
        F.when(~has_doc, F.lit("html"))
        .when((F.substring(raw, 1, 4) == F.lit(_PDF_MAGIC)) | ct.contains("pdf"), F.lit("pdf"))
        .when(ct.contains("wordprocessingml.document") | path.endswith(".docx"), F.lit("docx"))
        .when((ct == "application/msword") | path.endswith(".doc"), F.lit("doc"))
        .when(ct.contains("html") | path.endswith(".html") | path.endswith(".htm"), F.lit("html"))
        .when(looks_like_html(raw), F.lit("html"))
        .otherwise(F.lit("bin"))
    )


def stored_content_type(ext: Column, content_type: Column, document_url: Column, raw: Column) -> Column:
    """Content type stored with the bytes: the declared one, else the default.

    A document sniffed as HTML (no declared html type or suffix) is stored as
    ``text/html`` whatever it declared.
    """
    ct = F.coalesce(content_type_base(content_type), F.lit(""))
    path = F.lower(url_path(document_url))
    has_doc = document_url.isNotNull() & (document_url != "")
    sniffed = (
        has_doc & (ext == "html")
        & ~(ct.contains("html") | path.endswith(".html") | path.endswith(".htm"))
    )
    default = F.create_map(*[F.lit(x) for kv in DEFAULT_CONTENT_TYPES.items() for x in kv])[ext]
    return F.when(sniffed, F.lit("text/html")).when(ct != "", ct).otherwise(default)


def with_file_type(df, raw="raw_bytes", content_type="content_type", document_url="document_url",
                   ext_col="extension", type_col="stored_type"):
    """Add the detected extension and stored content type to ``df``."""
    df = df.withColumn(ext_col, detect_extension(F.col(raw), F.col(content_type), F.col(document_url)))
    return df.withColumn(
        type_col,
        stored_content_type(F.col(ext_col), F.col(content_type), F.col(document_url), F.col(raw)),
    )
