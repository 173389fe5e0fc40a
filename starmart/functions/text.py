"""Normalization and parsing of titles, artist names and user agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Matches a featured artist credit, either in brackets or at the end of a lowercase name or title.
_FEATURED_ARTIST_PATTERN = (
    r" [(\[](?:feat\.?|ft\.?|featuring) [^)\]]*[)\]]| (?:feat\.?|ft\.|featuring) .*"
)
# Ambiguous separators that may introduce a collaborator or be part of a band name.
_COLLABORATOR_PATTERN = r"(?:,| &| \+| /| and| with| ft| vs\.?| x) .*"

# Notes that mark a reissue of the same recording. Live versions, remixes and edits count as distinct recordings.
_REISSUE_WORDS = r"(?:\d{4} )?(?:digital(?:ly)? )?(?:remaster(?:ed)?|reissue|album version|bonus track)"
_REISSUE_NOTE_PATTERN = rf" [(\[]{_REISSUE_WORDS}(?: \d{{4}}| version)?[)\]]| - {_REISSUE_WORDS}(?: \d{{4}}| version)?$"


def normalize_nfc(value: Column) -> Column:
    """Normalize text to Unicode NFC using Spark's bundled ICU library. ASCII text is returned unchanged."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), value, F.lit(False)
    )
    return F.when(F.octet_length(value) > F.length(value), normalized).otherwise(value)


def normalize_text(value: Column) -> Column:
    """Normalize to NFC, lowercase, trim and collapse repeated spaces. Accents and punctuation are preserved."""
    # Use the root collation so lowercasing doesn't depend on the executor's locale.
    lowercased = F.collate(
        F.lower(F.collate(normalize_nfc(value), "UNICODE")), "UTF8_BINARY"
    )
    return F.regexp_replace(F.trim(lowercased), " {2,}", " ")


def extract_lead_artist(artist_name: Column) -> Column:
    """Normalize an artist name and remove featured artist credits."""
    return F.regexp_replace(normalize_text(artist_name), _FEATURED_ARTIST_PATTERN, "")


def extract_first_artist(lead_artist: Column) -> Column:
    """Return the first artist in an ``extract_lead_artist`` result.

    This may truncate a band name, so it is not sufficient for a match on its own.
    """
    return F.regexp_replace(lead_artist, _COLLABORATOR_PATTERN, "")


def extract_base_title(title: Column) -> Column:
    """Normalize a title and remove reissue notes and featured artist credits."""
    return F.regexp_replace(
        F.regexp_replace(normalize_text(title), _REISSUE_NOTE_PATTERN, ""),
        _FEATURED_ARTIST_PATTERN,
        "",
    )


def _or_unknown(value: Column) -> Column:
    return F.coalesce(F.nullif(F.trim(value), F.lit("")), F.lit(UNKNOWN))


def _strip_quotes(user_agent: Column) -> Column:
    return F.replace(user_agent, F.lit('"'))


def parse_user_agent_client(user_agent: Column) -> Column:
    """Extract the client from a user agent of the form 'Client/version (Device; System)'."""
    return _or_unknown(F.substring_index(_strip_quotes(user_agent), "/", 1))


def parse_user_agent_device(user_agent: Column) -> Column:
    """Extract the device from a user agent of the form 'Client/version (Device; System)'."""
    return _or_unknown(F.regexp_extract(_strip_quotes(user_agent), r"\(([^;)]*)", 1))
