"""Dashboard analytics over the star (all facts) and the fine star.

Each function takes the analysis table and returns a lazy DataFrame with the
rows behind one chart or figure.  Grouped means drop rows whose group key is
NULL unless stated; means are over fact rows, so a reading counts once per
band.  Scalars such as a percentile or bounds are one-row tables joined back
with a broadcast, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar import config
from aerostar.functions import scalars as S
from aerostar.operators.stats import box_summary, equal_width_bin, exact_quantiles
from aerostar.session import cut_lineage

SITE_KEYS = ["AERONET_Site", "Latitude", "Longitude", "Country", "Continent"]


def _check_var(v: str, allowed: list[str]) -> str:
    if v not in allowed:
        raise ValueError(f"variable must be one of {allowed}, not {v!r}")
    return v


def aod_trend_by_group(star: DataFrame, grain: str = "month") -> DataFrame:
    """Mean AOD per time bucket and particle group; no empty buckets are added."""
    return (
        star.filter(F.col("Date").isNotNull())
        .groupBy(S.time_bucket("Date", grain).alias("period"), "Particle_group")
        .agg(F.avg("AOD_Value").alias("mean_aod"), F.count(F.lit(1)).alias("n_facts"))
        .orderBy("period", "Particle_group")
    )


def aod_histogram(star: DataFrame, bins: int = 40) -> DataFrame:
    """Counts of AOD per particle group in equal-width bins from the smallest to the largest AOD."""
    vals = star.select("Particle_group", "AOD_Value").filter(F.col("AOD_Value").isNotNull())
    rng = vals.agg(F.min("AOD_Value").alias("lo"), F.max("AOD_Value").alias("hi"))
    b = equal_width_bin(F.col("AOD_Value"), F.col("lo"), F.col("hi"), bins)
    counted = (
        vals.crossJoin(F.broadcast(rng))
        .groupBy("Particle_group", b.alias("bin"), "lo", "hi")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return counted.select(
        "Particle_group", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        "n",
    )


def aod_box_by_group(star: DataFrame) -> DataFrame:
    """Box-plot summary of AOD per particle group."""
    return box_summary(star.select("Particle_group", "AOD_Value"), ["Particle_group"], "AOD_Value")


def aod_spectrum(star: DataFrame) -> DataFrame:
    """Mean AOD per wavelength and particle group, in ascending wavelength order."""
    return (
        star.filter(F.col("Wavelength_nm").isNotNull())
        .groupBy("Wavelength_nm", "Particle_group")
        .agg(F.avg("AOD_Value").alias("mean_aod"), F.count(F.lit(1)).alias("n_facts"))
        .orderBy("Wavelength_nm", "Particle_group")
    )


def _with_site(star: DataFrame) -> DataFrame:
    return star.dropna(subset=SITE_KEYS)


def site_means(star: DataFrame) -> DataFrame:
    """Mean AOD and Angstrom exponent per site and position, for sites inside a country."""
    return _with_site(star).groupBy(*SITE_KEYS).agg(
        F.avg("AOD_Value").alias("mean_aod"),
        F.avg("Angstrom_Exponent").alias("mean_angstrom"),
        F.count(F.lit(1)).alias("n_facts"),
    )


def country_means(star: DataFrame) -> DataFrame:
    return star.filter(F.col("Country").isNotNull()).groupBy("Country").agg(
        F.avg("AOD_Value").alias("mean_aod"), F.count(F.lit(1)).alias("n_facts"))


def site_climate_means(star: DataFrame, v: str = "temperature_2m_mean") -> DataFrame:
    """Per site, mean AOD and mean of ``v``, both over the rows that have ``v``."""
    _check_var(v, config.CLIMATE_VARIABLES)
    return (
        _with_site(star).filter(F.col(v).isNotNull())
        .groupBy(*SITE_KEYS)
        .agg(F.avg("AOD_Value").alias("mean_aod"), F.avg(v).alias("mean_clim"), F.count(F.lit(1)).alias("n_facts"))
    )


def continent_group_means(star: DataFrame) -> DataFrame:
    return star.filter(F.col("Continent").isNotNull()).groupBy("Continent", "Particle_group").agg(
        F.avg("AOD_Value").alias("mean_aod"), F.count(F.lit(1)).alias("n_facts"))


CORRELATION_VARIABLES = ["AOD_Value", *config.CLIMATE_VARIABLES]


def climate_correlation(star: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Sample Pearson matrix over rows complete in every variable (49 rows by default).

    Computed from one aggregate of sample covariances and standard deviations;
    an undefined correlation (constant column, fewer than two rows) is NULL.
    """
    vs = variables or CORRELATION_VARIABLES
    rows = star.select(*vs).dropna()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, a in enumerate(vs):
        aggs.append(F.stddev_samp(a).alias(f"sd{i}"))
        for j in range(i + 1, len(vs)):
            aggs.append(F.covar_samp(a, vs[j]).alias(f"cv{i}_{j}"))
    stats = rows.agg(*aggs)
    cells = []
    for i, a in enumerate(vs):
        for j, b in enumerate(vs):
            sd_i, sd_j = F.col(f"sd{i}"), F.col(f"sd{j}")
            defined = (F.col("n_rows") >= 2) & (sd_i > 0) & (sd_j > 0)
            if i == j:
                val = F.when(defined, F.lit(1.0))
            else:
                cv = F.col(f"cv{min(i, j)}_{max(i, j)}")
                val = F.when(defined, F.try_divide(cv, sd_i * sd_j))
            cells.append(F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"),
                                  val.cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*cells)), F.col("n_rows").cast("long").alias("n_rows"))


def monthly_aod_climate(star: DataFrame, v: str = "temperature_2m_mean") -> DataFrame:
    _check_var(v, config.CLIMATE_VARIABLES)
    return (
        star.filter(F.col("Date").isNotNull())
        .groupBy(S.time_bucket("Date", "month").alias("month"))
        .agg(F.avg("AOD_Value").alias("mean_aod"), F.avg(v).alias("mean_clim"))
        .orderBy("month")
    )


def group_continent_summary(star: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and count per group and continent; NULL continent kept."""
    return star.groupBy("Particle_group", "Continent").agg(
        F.avg("AOD_Value").alias("mean_aod"),
        F.stddev_samp("AOD_Value").alias("std_aod"),
        F.count(F.lit(1)).alias("n"),
    )


def dashboard_filter(star: DataFrame, start=None, end=None, groups=None, wavelengths=None,
                     countries=None, continents=None, aod_lo=None, aod_hi=None,
                     enrichment: str = "all") -> DataFrame:
    """The live dashboard's filters; an absent or empty list means no filter."""
    cond: Column = F.lit(True)
    if start is not None and end is not None:
        cond = cond & F.col("Date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    for col, values in (("Particle_group", groups), ("Wavelength_nm", wavelengths),
                        ("Country", countries), ("Continent", continents)):
        if values:
            cond = cond & F.col(col).isin(list(values))
    if aod_lo is not None:
        cond = cond & (F.col("AOD_Value") >= F.lit(aod_lo))
    if aod_hi is not None:
        cond = cond & (F.col("AOD_Value") <= F.lit(aod_hi))
    if enrichment == "enriched":
        cond = cond & (F.col("is_enriched") == 1)
    elif enrichment == "not_enriched":
        cond = cond & (F.col("is_enriched") == 0)
    elif enrichment != "all":
        raise ValueError("enrichment must be 'all', 'enriched' or 'not_enriched'")
    return star.filter(cond)


def fine_year_site_filter(fine: DataFrame, year_from: int | None = None, year_to: int | None = None,
                          sites: list[str] | None = None) -> DataFrame:
    """Inclusive year range and a site list; an empty list selects nothing."""
    cond: Column = F.lit(True)
    if year_from is not None:
        cond = cond & (F.col("Year") >= year_from)
    if year_to is not None:
        cond = cond & (F.col("Year") <= year_to)
    if sites is not None:
        cond = cond & (F.col("AERONET_Site").isin(list(sites)) if sites else F.lit(False))
    return fine.filter(cond)


SCATTER_X = ["Angstrom_Exponent", *config.CLIMATE_VARIABLES]


def scatter_points(star: DataFrame, x: str = "Angstrom_Exponent") -> DataFrame:
    _check_var(x, SCATTER_X)
    return star.filter(F.col(x).isNotNull() & F.col("AOD_Value").isNotNull()).select(
        "Fact_ID", F.col(x).alias("x"), "AOD_Value", F.col("Particle_group").alias("label"))


FINE_SCATTER_X = [*(m for m in config.WEATHER_MEASURES if m != "wind_direction_10m_dominant"),
                  "Precipitable_Water", "Angstrom_Exponent"]


def fine_climate_scatter(fine: DataFrame, x: str = "temperature_2m_mean", colour: str = "Year") -> DataFrame:
    """One point per fine row that has ``x``, coloured by year or site."""
    _check_var(x, FINE_SCATTER_X)
    _check_var(colour, ["Year", "AERONET_Site"])
    return fine.filter(F.col(x).isNotNull()).select(
        "Fact_ID", F.col(x).alias("x"), "AOD_Value", F.col(colour).cast("string").alias("colour"))


def site_map_points(site_clim: DataFrame, v: str = "temperature_2m_mean") -> DataFrame:
    """Two map points per site: AOD (west of the site) and ``v`` (east), with marker sizes."""
    m = site_clim.agg(F.coalesce(F.min(F.when(F.col("mean_clim") > 0, F.col("mean_clim"))), F.lit(4.0)).alias("__m"))
    pts = F.array(
        F.struct(F.lit("AOD").alias("Variable"), F.col("mean_aod").alias("Value"),
                 (F.col("Longitude") - 0.3).alias("Lon_plot"), F.lit(8.0).alias("Marker_size")),
        F.struct(F.lit(v).alias("Variable"), F.col("mean_clim").alias("Value"),
                 (F.col("Longitude") + 0.3).alias("Lon_plot"),
                 F.greatest(F.col("mean_clim"), F.col("__m")).alias("Marker_size")),
    )
    return site_clim.crossJoin(F.broadcast(m)).select(*SITE_KEYS, F.inline(pts))


def filter_domains(star: DataFrame, fine: DataFrame) -> DataFrame:
    """One row with the choices the dashboards' filters offer."""
    def choices(c: str) -> Column:
        return F.sort_array(F.collect_set(c))

    of_star = star.agg(
        F.min("Date").alias("min_date"), F.max("Date").alias("max_date"),
        (F.floor(F.min("AOD_Value") * 100) / 100).alias("aod_lo"),
        (F.ceil(F.max("AOD_Value") * 100) / 100).alias("aod_hi"),
        choices("Particle_group").alias("groups"), choices("Country").alias("countries"),
        choices("Continent").alias("continents"), choices("Wavelength_nm").alias("wavelengths"),
    )
    of_fine = fine.agg(F.min("Year").alias("fine_year_min"), F.max("Year").alias("fine_year_max"),
                       choices("AERONET_Site").alias("fine_sites"))
    return of_star.crossJoin(of_fine).select(
        "min_date", "max_date", "aod_lo", "aod_hi", "groups", "countries", "continents", "wavelengths",
        "fine_year_min", "fine_year_max", "fine_sites")


def kpi_overview(star: DataFrame) -> DataFrame:
    return star.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("AOD_Value").alias("mean_aod"),
        F.avg("Angstrom_Exponent").alias("mean_angstrom"),
        F.count_distinct("AERONET_Site").alias("n_sites"),
    )


def _p90(fine: DataFrame) -> DataFrame:
    return exact_quantiles(fine.select("AOD_Value"), [], "AOD_Value", {"p90": 0.9}).select("p90")


def fine_aod_p90(fine: DataFrame, p90: DataFrame | None = None) -> DataFrame:
    """Exact interpolated 90th percentile of AOD and the number of values (one row).

    Here and below, ``p90`` is that percentile if it is known already.
    """
    # A global aggregate yields one row even over no input, so p90 is then NULL.
    n = fine.agg(F.count("AOD_Value").alias("n"))
    return n.crossJoin(F.broadcast(p90 or _p90(fine))).select("p90", "n")


def kpi_fine(fine: DataFrame, p90: DataFrame | None = None) -> DataFrame:
    base = fine.agg(
        F.avg("AOD_Value").alias("mean_aod"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("AERONET_Site").alias("n_sites"),
    )
    p = fine_aod_p90(fine, p90).select("p90")
    return base.crossJoin(F.broadcast(p)).select("mean_aod", "n_rows", "n_sites", "p90")


def fine_daily_mean(fine: DataFrame) -> DataFrame:
    return (fine.groupBy("Date").agg(F.avg("AOD_Value").alias("mean_aod"), F.count(F.lit(1)).alias("n_rows"))
            .orderBy("Date"))


PROFILE_COLUMNS = [
    "temperature_2m_mean", "shortwave_radiation_sum", "relative_humidity_2m_mean", "wind_speed_10m_max",
    "et0_fao_evapotranspiration", "sunshine_duration",
]


def fine_site_profile(fine: DataFrame) -> DataFrame:
    return fine.groupBy("AERONET_Site", "Latitude", "Longitude").agg(
        F.avg("AOD_Value").alias("mean_aod"),
        *[F.avg(c).alias(f"mean_{c}") for c in PROFILE_COLUMNS],
        F.avg("Precipitable_Water").alias("mean_precipitable_water"),
    )


def climate_heatmap(fine: DataFrame, x: str = "temperature_2m_mean", y: str = "relative_humidity_2m_mean",
                    nx: int = 10, ny: int = 10) -> DataFrame:
    """Mean AOD on an equal-width grid of two different weather variables."""
    if x == y:
        raise ValueError("x and y must be different variables")
    _check_var(x, config.WEATHER_MEASURES)
    _check_var(y, config.WEATHER_MEASURES)
    rows = fine.select(F.col(x).alias("__x"), F.col(y).alias("__y"), "AOD_Value").dropna()
    rng = rows.agg(F.min("__x").alias("x0"), F.max("__x").alias("x1"),
                   F.min("__y").alias("y0"), F.max("__y").alias("y1"))
    xb = equal_width_bin(F.col("__x"), F.col("x0"), F.col("x1"), nx)
    yb = equal_width_bin(F.col("__y"), F.col("y0"), F.col("y1"), ny)
    cells = rows.crossJoin(F.broadcast(rng)).groupBy(
        xb.alias("x_bin"), yb.alias("y_bin"), "x0", "x1", "y0", "y1"
    ).agg(F.avg("AOD_Value").alias("mean_aod"), F.count(F.lit(1)).alias("n_rows"))
    wx = (F.col("x1") - F.col("x0")) / nx
    wy = (F.col("y1") - F.col("y0")) / ny
    return cells.select(
        "x_bin", "y_bin",
        (F.col("x0") + (F.col("x_bin") - 1) * wx).alias("x_lo"),
        F.when(F.col("x1") == F.col("x0"), F.col("x0")).otherwise(F.col("x0") + F.col("x_bin") * wx).alias("x_hi"),
        (F.col("y0") + (F.col("y_bin") - 1) * wy).alias("y_lo"),
        F.when(F.col("y1") == F.col("y0"), F.col("y0")).otherwise(F.col("y0") + F.col("y_bin") * wy).alias("y_hi"),
        "mean_aod", "n_rows",
    )


def high_low_split(fine: DataFrame, p90: DataFrame | None = None) -> DataFrame:
    """Label each row 'high' when its AOD reaches the 90th percentile, else 'low'."""
    return fine.crossJoin(F.broadcast(p90 or _p90(fine))).select(
        "Fact_ID", "AOD_Value",
        F.when(F.col("AOD_Value") >= F.col("p90"), "high").otherwise("low").alias("AOD_group"),
    )


BOX_VARIABLES = [*config.CLIMATE_VARIABLES, "Precipitable_Water"]


def climate_box_high_low(fine: DataFrame, v: str = "temperature_2m_mean", p90: DataFrame | None = None) -> DataFrame:
    _check_var(v, BOX_VARIABLES)
    labelled = fine.crossJoin(F.broadcast(p90 or _p90(fine))).select(
        F.when(F.col("AOD_Value") >= F.col("p90"), "high").otherwise("low").alias("AOD_group"),
        F.col(v).alias("__v"),
    )
    return box_summary(labelled, ["AOD_group"], "__v")


def monthly_resample(fine: DataFrame, v: str = "temperature_2m_mean") -> DataFrame:
    """Monthly means on a gap-free calendar of months labelled by their last day."""
    _check_var(v, BOX_VARIABLES)
    monthly = fine.groupBy(F.trunc("Date", "month").alias("__m")).agg(
        F.avg("AOD_Value").alias("mean_aod"), F.avg(v).alias("mean_clim"))
    span = fine.agg(F.trunc(F.min("Date"), "month").alias("a"), F.trunc(F.max("Date"), "month").alias("b"))
    spine = span.filter(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("__m"))
    return (
        spine.join(monthly, "__m", "left")
        .select(F.last_day("__m").alias("month_end"), "mean_aod", "mean_clim")
        .orderBy("month_end")
    )


def approx_aod_quantiles(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile per group from a bounded-size sketch."""
    q = F.percentile_approx("AOD_Value", [0.25, 0.5, 0.75, 0.9], accuracy)
    return star.groupBy("Particle_group").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "Particle_group", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def approx_fine_p90(fine: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return fine.agg(F.percentile_approx("AOD_Value", 0.9, accuracy).alias("p90"),
                    F.count(F.lit(1)).alias("n"))


def _figure_rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("figure"), F.to_json(F.struct(*df.columns)).alias("row"))


def _all_figures(figures: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in figures.items():
        part = _figure_rows(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def live_dashboard(star: DataFrame, v: str = "temperature_2m_mean", **filters) -> DataFrame:
    """Every figure of the live dashboard under one set of filters, one JSON line per chart row."""
    s = cut_lineage(dashboard_filter(star, **filters))
    sc = site_climate_means(s, v)
    return _all_figures({
        "kpi_overview": kpi_overview(s),
        "aod_trend_by_group": aod_trend_by_group(s, "month"),
        "aod_histogram": aod_histogram(s),
        "aod_box_by_group": aod_box_by_group(s),
        "aod_spectrum": aod_spectrum(s),
        "scatter_points": scatter_points(s),
        "climate_scatter_points": scatter_points(s, v),
        "site_means": site_means(s),
        "country_means": country_means(s),
        "site_climate_means": sc,
        "site_map_points": site_map_points(sc, v),
        "continent_group_means": continent_group_means(s),
        "climate_correlation": climate_correlation(s),
        "monthly_aod_climate": monthly_aod_climate(s, v),
        "group_continent_summary": group_continent_summary(s),
    })


def fine_dashboard(fine: DataFrame, year_from: int | None = None, year_to: int | None = None,
                   sites: list[str] | None = None, v: str = "temperature_2m_mean") -> DataFrame:
    """Every figure of the static fine-particle dashboard under one year range and site list."""
    f = cut_lineage(fine_year_site_filter(fine, year_from, year_to, sites))
    p90 = cut_lineage(_p90(f))
    return _all_figures({
        "kpi_fine": kpi_fine(f, p90),
        "fine_daily_mean": fine_daily_mean(f),
        "fine_site_profile": fine_site_profile(f),
        "fine_climate_scatter": fine_climate_scatter(f, v),
        "climate_heatmap": climate_heatmap(f),
        "high_low_split": high_low_split(f, p90),
        "climate_box_high_low": climate_box_high_low(f, v, p90),
        "monthly_resample": monthly_resample(f, v),
    })
