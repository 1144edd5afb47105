"""Band rasters as block tables: inventory, pixels, band pairing and NDVI.

A raster is a header row (grid, CRS, nodata, block size) plus square pixel
blocks whose ``cells`` array is row-major and NULL-padded past the raster's
edges. Pixels are keyed on one global grid per (epsg, res):
``gx = floor(x / res)`` and ``gy = floor(-y / res)`` at the pixel centre, so
rasters of overlapping tiles share pixel keys.

Work that pairs two aligned rasters (red and near infrared of one scene) joins
whole blocks and explodes the zipped arrays afterwards, so the shuffle moves
arrays of samples rather than one keyed row per pixel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.functions import names
from verdure.llm.tables import saved
from verdure.schemas import NIR, RED

# NDVI gates of a scene or clipped raster.
NDVI_LIMIT = 1.1
MAX_NODATA_PCT = 90.0
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def raster_inventory(band_paths: DataFrame, processed_names: DataFrame) -> DataFrame:
    """Typed columns of raw band file names and processed NDVI file names.

    ``band_paths`` has a ``path`` column, ``processed_names`` a
    ``source_raster`` column. Names that do not fit their pattern are
    ``bad_name``; fitting names whose numbers are not a real date are
    ``bad_date``; either way the parsed columns are NULL.
    """
    raw_name = F.col("name")
    raw = names.raw_band_fields(raw_name)
    raw_err = F.when(~raw["fits"], "bad_name").when(raw["date"].isNull(), "bad_date")
    raws = band_paths.select(F.col("path").alias("name")).distinct().select(
        "name",
        F.lit("raw").alias("stage"),
        F.lit(None).cast("string").alias("zone"),
        F.when(raw_err.isNull(), raw["tile"]).alias("tile"),
        F.when(raw_err.isNull(), raw["band"]).alias("band"),
        F.when(raw_err.isNull(), raw["date"]).alias("date"),
        raw_err.alias("error"),
    )
    pro = names.processed_fields(raw_name)
    pro_err = F.when(~pro["fits"], "bad_name").when(pro["date"].isNull(), "bad_date")
    processed = (
        processed_names.select(F.col("source_raster").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
        .select(
            "name",
            F.lit("processed").alias("stage"),
            F.when(pro_err.isNull(), pro["zone"]).alias("zone"),
            F.lit(None).cast("string").alias("tile"),
            F.lit(None).cast("string").alias("band"),
            F.when(pro_err.isNull(), pro["date"]).alias("date"),
            pro_err.alias("error"),
        )
    )
    return raws.unionByName(processed)


def parsed_headers(headers: DataFrame) -> DataFrame:
    """Band headers whose file names parse, with tile, date and band columns."""
    raw = names.raw_band_fields(F.col("path"))
    return headers.select("*", raw["tile"].alias("tile"), raw["date"].alias("date"), raw["band"].alias("band")).where(
        F.col("date").isNotNull() & F.col("tile").isNotNull()
    )


def grid_origin(headers: DataFrame) -> DataFrame:
    """Add ``gx0``/``gy0``: global pixel indices of the raster's top-left pixel."""
    return headers.withColumn("gx0", F.floor(F.col("x0") / F.col("res") + 0.5).cast("long")).withColumn(
        "gy0", F.floor(-F.col("y0") / F.col("res") + 0.5).cast("long")
    )


def _cell_position(pos: Column, block: Column, bx: Column, by: Column) -> tuple[Column, Column]:
    """Raster (col, row) of cell ``pos`` of block (bx, by)."""
    col = bx * block + F.pmod(pos, block)
    row = by * block + F.floor(pos / block).cast("int")
    return col, row


def band_pixels(headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per non-NULL sample inside its raster, on the global pixel grid."""
    hdr = grid_origin(headers).select("path", "epsg", "res", "width", "height", "block_size", "gx0", "gy0")
    joined = blocks.join(hdr, "path")
    cells = joined.select(
        "path", "epsg", "res", "width", "height", "block_size", "gx0", "gy0", "bx", "by",
        F.posexplode("cells").alias("pos", "value"),
    )
    col, row = _cell_position(F.col("pos"), F.col("block_size"), F.col("bx"), F.col("by"))
    inside = F.col("value").isNotNull() & (col < F.col("width")) & (row < F.col("height"))
    return cells.where(inside).select(
        "path", "epsg", "res", (F.col("gx0") + col).alias("gx"), (F.col("gy0") + row).alias("gy"), "value"
    )


def pick_monthly_file(inventory: DataFrame) -> DataFrame:
    """The last band file by name per tile, month and band (``..._9_`` sorts after ``..._10_``)."""
    raw = inventory.where((F.col("stage") == "raw") & F.col("error").isNull())
    last = raw.groupBy("tile", F.year("date").alias("year"), F.month("date").alias("month"), "band").agg(
        F.max(F.struct(F.col("name").alias("path"), "date")).alias("__l")
    )
    return last.select("tile", "year", "month", "band", F.col("__l.path").alias("path"), F.col("__l.date").alias("date"))


def pair_bands(picked: DataFrame) -> DataFrame:
    """Red and near-infrared file per tile and month; a missing band or two days are errors."""
    paired = picked.groupBy("tile", "year", "month").agg(
        F.max(F.when(F.col("band") == RED, F.struct("path", "date"))).alias("__r"),
        F.max(F.when(F.col("band") == NIR, F.struct("path", "date"))).alias("__n"),
    )
    error = (
        F.when(F.col("__r").isNull() | F.col("__n").isNull(), "missing_band")
        .when(F.col("__r.date") != F.col("__n.date"), "day_mismatch")
    )
    return paired.select(
        "tile", "year", "month", F.col("__r.path").alias("red_path"), F.col("__n.path").alias("nir_path"), error.alias("error")
    )


_GRID = ["epsg", "x0", "y0", "res", "width", "height"]


def scene_band_pairs(headers: DataFrame) -> DataFrame:
    """Per (tile, date) with both bands: both headers side by side and ``aligned``.

    Aligned means equal CRS, origin, pixel size and dimensions, NULL equal
    to NULL.
    """
    hdr = parsed_headers(headers)
    cols = ["path", *_GRID, "nodata", "block_size"]
    red = hdr.where(F.col("band") == RED).select("tile", "date", *[F.col(c).alias(f"r_{c}") for c in cols])
    nir = hdr.where(F.col("band") == NIR).select("tile", "date", *[F.col(c).alias(f"n_{c}") for c in cols])
    pairs = red.join(nir, ["tile", "date"])
    aligned = None
    for c in _GRID:
        eq = F.col(f"r_{c}").eqNullSafe(F.col(f"n_{c}"))
        aligned = eq if aligned is None else aligned & eq
    return pairs.withColumn("aligned", aligned)


def check_band_alignment(headers: DataFrame) -> DataFrame:
    return scene_band_pairs(headers).select("tile", "date", "aligned")


def ndvi_value(red: Column, nir: Column, red_nodata: Column, nir_nodata: Column) -> Column:
    """float32 NDVI of raw samples; NULL for a zero sum or, when both bands
    declare nodata, a sample equal to its band's value.

    Both operands are exact in float32, and a double quotient rounded to
    float32 equals the float32 quotient, so the result matches float32 maths.
    """
    r = red.cast("float")
    n = nir.cast("float")
    masked = red_nodata.isNotNull() & nir_nodata.isNotNull() & (
        (red.cast("double") == red_nodata) | (nir.cast("double") == nir_nodata)
    )
    total = (n + r).cast("double")
    ratio = ((n - r).cast("double") / F.nullif(total, F.lit(0.0))).cast("float")
    return F.when(red.isNull() | nir.isNull() | masked, F.lit(None).cast("float")).otherwise(ratio)


def _common_side(red: Column, nir: Column) -> Column:
    """Side of a square that both bands' blocks divide into: the smaller block, or one pixel."""
    small, large = F.least(red, nir), F.greatest(red, nir)
    return F.when(large % small == 0, small).otherwise(F.lit(1))


def _squares(cells: Column, size: Column, side: Column) -> Column:
    """A block of ``size`` squared cells as squares of ``side``, each with its column ``i`` and row ``j``."""
    n = (size / side).cast("int")

    def square(k: Column) -> Column:
        i, j = F.pmod(k, n), F.floor(k / n).cast("int")
        rows = F.transform(F.sequence(F.lit(0), side - 1), lambda r: F.slice(cells, (j * side + r) * size + i * side + 1, side))
        return F.struct(i.alias("i"), j.alias("j"), F.flatten(rows).alias("cells"))

    whole = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"), cells.alias("cells")))
    return F.when(n == 1, whole).otherwise(F.transform(F.sequence(F.lit(0), n * n - 1), square))


def _scene_blocks(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Red and near-infrared cells of each aligned scene side by side, for every block of the raster.

    The block table is read once: every block is tagged with its scene and
    band, cut to the side ``B`` that both bands share, and one group-by on the
    block position gathers both bands. The set collected per block holds at
    most one entry per band, however often the block was delivered, so
    ``blocks`` may keep its repeated copies. Blocks that were never delivered
    have NULL cells.
    """
    role = lambda band, prefix: pairs.select(
        F.col(f"{prefix}_path").alias("path"), F.col(f"{prefix}_block_size").alias("size"), "tile", "date", "B", F.lit(band).alias("band")
    )
    tagged = blocks.join(role(RED, "r").unionByName(role(NIR, "n")).distinct(), "path")
    parts = F.col("size") / F.col("B")
    cut = tagged.select("tile", "date", "band", "bx", "by", parts.cast("int").alias("parts"), F.explode(_squares(F.col("cells"), F.col("size"), F.col("B"))).alias("s"))
    cut = cut.select(
        "tile", "date", (F.col("bx") * F.col("parts") + F.col("s.i")).alias("bx"), (F.col("by") * F.col("parts") + F.col("s.j")).alias("by"),
        F.struct("band", F.col("s.cells").alias("cells")).alias("b"),
    )
    steps = lambda pixels: F.explode(F.sequence(F.lit(0), F.ceil(F.col(pixels) / F.col("B")).cast("int") - 1))
    whole = pairs.select("tile", "date", "height", "B", steps("width").alias("bx")).select("tile", "date", "bx", steps("height").alias("by"))
    # collect_set leaves the NULL of an undelivered block out.
    grouped = cut.unionByName(whole, allowMissingColumns=True).groupBy("tile", "date", "bx", "by").agg(F.collect_set("b").alias("__b"))

    def cells_of(band: str) -> Column:
        return F.try_element_at(F.filter("__b", lambda x: x["band"] == F.lit(band)), F.lit(1))["cells"]

    return grouped.select("tile", "date", "bx", "by", cells_of(RED).alias("red"), cells_of(NIR).alias("nir"))


def _scene_cells(headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every block of every scene whose two bands are aligned, with both samples of each cell in ``cells``.

    The scenes' small rows are saved first. They are then made once, and as long as Spark finds
    their table small, blocks are shuffled only to meet their other band.
    """
    pairs = scene_band_pairs(headers).where("aligned").withColumnsRenamed({f"r_{c}": c for c in ("x0", "y0", "res", "width", "height")})
    pairs = saved(grid_origin(pairs).withColumn("B", _common_side(F.col("r_block_size"), F.col("n_block_size"))))
    info = pairs.select("tile", "date", "gx0", "gy0", "width", "height", "B", F.col("r_nodata").alias("rnd"), F.col("n_nodata").alias("nnd"))
    empty = F.array_repeat(F.lit(None).cast("int"), F.col("B") * F.col("B"))
    cells = F.arrays_zip(F.coalesce("red", empty).alias("r"), F.coalesce("nir", empty).alias("n"))
    return _scene_blocks(blocks, pairs).join(info, ["tile", "date"]).select(*info.columns, "bx", "by", cells.alias("cells"))


def ndvi_pixels(headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """float32 NDVI of every pixel of every scene whose two bands are aligned.

    The bands may be cut into blocks of different sizes.
    """
    cells = _scene_cells(headers, blocks)
    zipped = cells.select(*[c for c in cells.columns if c != "cells"], F.posexplode("cells").alias("pos", "s"))
    col, row = _cell_position(F.col("pos"), F.col("B"), F.col("bx"), F.col("by"))
    return zipped.where((col < F.col("width")) & (row < F.col("height"))).select(
        "tile",
        "date",
        (F.col("gx0") + col).alias("gx"),
        (F.col("gy0") + row).alias("gy"),
        ndvi_value(F.col("s.r"), F.col("s.n"), F.col("rnd"), F.col("nnd")).alias("ndvi"),
    )


def ndvi_blocks(headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """The pixels of :func:`ndvi_pixels` in square blocks of ``size`` pixels a side, row by row.

    ``gx, gy`` is a block's first pixel; only ``width`` x ``height`` pixels from there lie in the raster.
    """
    col, row = F.col("bx") * F.col("B"), F.col("by") * F.col("B")
    return _scene_cells(headers, blocks).select(
        "tile", "date", (F.col("gx0") + col).alias("gx"), (F.col("gy0") + row).alias("gy"),
        F.least("B", F.col("width") - col).alias("width"), F.least("B", F.col("height") - row).alias("height"), F.col("B").alias("size"),
        F.transform("cells", lambda s: ndvi_value(s["r"], s["n"], F.col("rnd"), F.col("nnd"))).alias("ndvi"),
    )


def ndvi_qa(ndvi: DataFrame, headers: DataFrame) -> DataFrame:
    """Summary and pass/fail gate of each scene's NDVI raster.

    The nodata share counts every pixel of the raster (width x height) that has
    no NDVI value, whether or not a row exists for it.
    """
    v = F.col("ndvi").cast("double")
    stats = ndvi.groupBy("tile", "date").agg(
        F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
        F.count(v).alias("__valid"),
    )
    sizes = scene_band_pairs(headers).select("tile", "date", (F.col("r_width") * F.col("r_height")).cast("double").alias("__total"))
    joined = stats.join(sizes, ["tile", "date"])
    nodata_pct = 100.0 * (F.col("__total") - F.col("__valid")) / F.col("__total")
    passed = ~(
        (F.col("__valid") == 0)
        | (F.col("min") < -NDVI_LIMIT)
        | (F.col("max") > NDVI_LIMIT)
        | (nodata_pct > MAX_NODATA_PCT)
    )
    return joined.select("tile", "date", "min", "max", "mean", "std", nodata_pct.alias("nodata_pct"), passed.alias("passed"))


def pixel_ndvi_quantiles_approx(ndvi: DataFrame, probabilities: tuple[float, ...] = DECILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each scene's valid NDVI values, with the exact count.

    Quantile sketches merge map-side, so a scene of any size costs one small
    sketch per task; the rank error is at most ``n / accuracy``.
    """
    v = F.col("ndvi").cast("double")
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    agg = ndvi.where(F.col("ndvi").isNotNull()).groupBy("tile", "date").agg(
        F.percentile_approx(v, probs, accuracy).alias("__q"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "tile", "date", F.posexplode(F.arrays_zip(probs.alias("p"), F.col("__q").alias("value"))).alias("__i", "__z"), "n"
    ).select("tile", "date", F.col("__z.p").alias("p"), F.col("__z.value").alias("value"), "n")
