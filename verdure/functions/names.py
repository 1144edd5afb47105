"""File-name and path parsing as column expressions.

Keys live in file names with unpadded month and day. Every parser returns
NULL for a name that does not fit and for numbers that are not a real date,
so callers can turn those into rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# tiles/{utm}/{latitude band}/{square}/{y}/{m}/{d}/{sequence}/metadata.xml
ARCHIVE_METADATA_RE = r"^tiles/([0-9]{1,2})/([A-Za-z])/([A-Za-z]{2})/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/([0-9]+)/metadata\.xml$"
# {tile}_{y}_{m}_{d}_{band}.{ext}
RAW_BAND_RE = r"^([A-Za-z0-9]{5})_([0-9]{4})_([0-9]{1,2})_([0-9]{1,2})_(B04|B08)\.([A-Za-z0-9]+)$"
# {zone}_{y}_{m}_{d}_NDVI.tif, the zone may itself contain underscores
PROCESSED_RE = r"^(.+)_([0-9]{4})_([0-9]{1,2})_([0-9]{1,2})_NDVI\.tif$"
# five-character tile id: 2-digit UTM zone, latitude band, two-letter square
TILE_RE = r"^([0-9]{1,2})([A-Za-z])([A-Za-z]{2})$"


def real_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when the numbers are not a calendar date."""
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    parsed = F.try_to_date(text, "yyyy-M-d")
    # The parser accepts what it can; insist the parts round-trip.
    ok = (F.year(parsed) == year.cast("int")) & (F.month(parsed) == month.cast("int")) & (F.dayofmonth(parsed) == day.cast("int"))
    return F.when(ok, parsed)


def _group(col: Column, pattern: str, idx: int) -> Column:
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, idx))


def archive_tile(path: Column) -> Column:
    """Five-character tile id of an archive metadata path, UTM zone zero-padded."""
    return F.when(
        path.rlike(ARCHIVE_METADATA_RE),
        F.concat(
            F.lpad(F.regexp_extract(path, ARCHIVE_METADATA_RE, 1), 2, "0"),
            F.regexp_extract(path, ARCHIVE_METADATA_RE, 2),
            F.regexp_extract(path, ARCHIVE_METADATA_RE, 3),
        ),
    )


def archive_date(path: Column) -> Column:
    return real_date(
        _group(path, ARCHIVE_METADATA_RE, 4).cast("int"),
        _group(path, ARCHIVE_METADATA_RE, 5).cast("int"),
        _group(path, ARCHIVE_METADATA_RE, 6).cast("int"),
    )


def raw_band_fields(name: Column) -> dict[str, Column]:
    """tile, band and date of ``{tile}_{y}_{m}_{d}_{band}.{ext}``."""
    fits = name.rlike(RAW_BAND_RE)
    date = real_date(
        _group(name, RAW_BAND_RE, 2).cast("int"),
        _group(name, RAW_BAND_RE, 3).cast("int"),
        _group(name, RAW_BAND_RE, 4).cast("int"),
    )
    return {
        "fits": fits,
        "tile": F.when(fits, F.regexp_extract(name, RAW_BAND_RE, 1)),
        "band": F.when(fits, F.regexp_extract(name, RAW_BAND_RE, 5)),
        "date": date,
    }


def processed_fields(name: Column) -> dict[str, Column]:
    """zone and date of ``{zone}_{y}_{m}_{d}_NDVI.tif``, parsed from the right."""
    fits = name.rlike(PROCESSED_RE)
    date = real_date(
        _group(name, PROCESSED_RE, 2).cast("int"),
        _group(name, PROCESSED_RE, 3).cast("int"),
        _group(name, PROCESSED_RE, 4).cast("int"),
    )
    return {"fits": fits, "zone": F.when(fits, F.regexp_extract(name, PROCESSED_RE, 1)), "date": date}


def tile_parts(tile: Column) -> dict[str, Column]:
    """UTM zone as an integer (leading zero dropped), latitude band and square."""
    return {
        "utm_zone": _group(tile, TILE_RE, 1).cast("int"),
        "lat_band": _group(tile, TILE_RE, 2),
        "square": _group(tile, TILE_RE, 3),
    }
