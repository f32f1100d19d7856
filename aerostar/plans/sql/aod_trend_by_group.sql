-- Mean AOD per month and particle group over every fact with a date.
WITH typed AS (
WITH ordered AS (
  SELECT row_number() OVER (ORDER BY line_no) - 1 AS src_seq, * FROM station_days
), cleaned AS (
  SELECT
    src_seq,
    src_seq // 100 AS batch_no,
    AERONET_Site,
    CASE WHEN regexp_full_match(Date_dd_mm_yyyy, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{4}')
         THEN CAST(try_strptime(Date_dd_mm_yyyy, '%d:%m:%Y') AS DATE) END AS Date,
    Time_hh_mm_ss AS Time,
    CASE WHEN lower(CAST(Precipitable_Water_cm AS VARCHAR)) LIKE '%nan' OR Precipitable_Water_cm = -999 THEN NULL ELSE Precipitable_Water_cm END AS Precipitable_Water,
    CASE WHEN lower(CAST(Angstrom_Exponent_440_870 AS VARCHAR)) LIKE '%nan' OR Angstrom_Exponent_440_870 = -999 THEN NULL ELSE Angstrom_Exponent_440_870 END AS Angstrom_Exponent,
    CASE WHEN lower(CAST(Site_Latitude_Degrees AS VARCHAR)) LIKE '%nan' OR Site_Latitude_Degrees = -999 THEN NULL ELSE Site_Latitude_Degrees END AS Latitude,
    CASE WHEN lower(CAST(Site_Longitude_Degrees AS VARCHAR)) LIKE '%nan' OR Site_Longitude_Degrees = -999 THEN NULL ELSE Site_Longitude_Degrees END AS Longitude,
    CASE WHEN lower(CAST(Site_Elevation_m AS VARCHAR)) LIKE '%nan' OR Site_Elevation_m = -999 THEN NULL ELSE Site_Elevation_m END AS Elevation,
    CASE WHEN lower(CAST(AOD_1640nm AS VARCHAR)) LIKE '%nan' OR AOD_1640nm = -999 THEN NULL ELSE AOD_1640nm END AS AOD_1640nm,
    CASE WHEN lower(CAST(AOD_1020nm AS VARCHAR)) LIKE '%nan' OR AOD_1020nm = -999 THEN NULL ELSE AOD_1020nm END AS AOD_1020nm,
    CASE WHEN lower(CAST(AOD_870nm AS VARCHAR)) LIKE '%nan' OR AOD_870nm = -999 THEN NULL ELSE AOD_870nm END AS AOD_870nm,
    CASE WHEN lower(CAST(AOD_865nm AS VARCHAR)) LIKE '%nan' OR AOD_865nm = -999 THEN NULL ELSE AOD_865nm END AS AOD_865nm,
    CASE WHEN lower(CAST(AOD_779nm AS VARCHAR)) LIKE '%nan' OR AOD_779nm = -999 THEN NULL ELSE AOD_779nm END AS AOD_779nm,
    CASE WHEN lower(CAST(AOD_675nm AS VARCHAR)) LIKE '%nan' OR AOD_675nm = -999 THEN NULL ELSE AOD_675nm END AS AOD_675nm,
    CASE WHEN lower(CAST(AOD_667nm AS VARCHAR)) LIKE '%nan' OR AOD_667nm = -999 THEN NULL ELSE AOD_667nm END AS AOD_667nm,
    CASE WHEN lower(CAST(AOD_620nm AS VARCHAR)) LIKE '%nan' OR AOD_620nm = -999 THEN NULL ELSE AOD_620nm END AS AOD_620nm,
    CASE WHEN lower(CAST(AOD_560nm AS VARCHAR)) LIKE '%nan' OR AOD_560nm = -999 THEN NULL ELSE AOD_560nm END AS AOD_560nm,
    CASE WHEN lower(CAST(AOD_555nm AS VARCHAR)) LIKE '%nan' OR AOD_555nm = -999 THEN NULL ELSE AOD_555nm END AS AOD_555nm,
    CASE WHEN lower(CAST(AOD_551nm AS VARCHAR)) LIKE '%nan' OR AOD_551nm = -999 THEN NULL ELSE AOD_551nm END AS AOD_551nm,
    CASE WHEN lower(CAST(AOD_532nm AS VARCHAR)) LIKE '%nan' OR AOD_532nm = -999 THEN NULL ELSE AOD_532nm END AS AOD_532nm,
    CASE WHEN lower(CAST(AOD_531nm AS VARCHAR)) LIKE '%nan' OR AOD_531nm = -999 THEN NULL ELSE AOD_531nm END AS AOD_531nm,
    CASE WHEN lower(CAST(AOD_510nm AS VARCHAR)) LIKE '%nan' OR AOD_510nm = -999 THEN NULL ELSE AOD_510nm END AS AOD_510nm,
    CASE WHEN lower(CAST(AOD_500nm AS VARCHAR)) LIKE '%nan' OR AOD_500nm = -999 THEN NULL ELSE AOD_500nm END AS AOD_500nm,
    CASE WHEN lower(CAST(AOD_490nm AS VARCHAR)) LIKE '%nan' OR AOD_490nm = -999 THEN NULL ELSE AOD_490nm END AS AOD_490nm,
    CASE WHEN lower(CAST(AOD_443nm AS VARCHAR)) LIKE '%nan' OR AOD_443nm = -999 THEN NULL ELSE AOD_443nm END AS AOD_443nm,
    CASE WHEN lower(CAST(AOD_440nm AS VARCHAR)) LIKE '%nan' OR AOD_440nm = -999 THEN NULL ELSE AOD_440nm END AS AOD_440nm,
    CASE WHEN lower(CAST(AOD_412nm AS VARCHAR)) LIKE '%nan' OR AOD_412nm = -999 THEN NULL ELSE AOD_412nm END AS AOD_412nm,
    CASE WHEN lower(CAST(AOD_400nm AS VARCHAR)) LIKE '%nan' OR AOD_400nm = -999 THEN NULL ELSE AOD_400nm END AS AOD_400nm,
    CASE WHEN lower(CAST(AOD_380nm AS VARCHAR)) LIKE '%nan' OR AOD_380nm = -999 THEN NULL ELSE AOD_380nm END AS AOD_380nm,
    CASE WHEN lower(CAST(AOD_340nm AS VARCHAR)) LIKE '%nan' OR AOD_340nm = -999 THEN NULL ELSE AOD_340nm END AS AOD_340nm
  FROM ordered
)
SELECT src_seq, batch_no, AERONET_Site, Date, Time, Precipitable_Water, Angstrom_Exponent,
  CASE WHEN Angstrom_Exponent >= 1.5 THEN 'fine' WHEN Angstrom_Exponent <= 1.0 THEN 'coarse'
       WHEN Angstrom_Exponent IS NOT NULL THEN 'mixed' END AS Particle_type,
  Latitude, Longitude, Elevation, AOD_1640nm, AOD_1020nm, AOD_870nm, AOD_865nm, AOD_779nm, AOD_675nm, AOD_667nm, AOD_620nm, AOD_560nm, AOD_555nm, AOD_551nm, AOD_532nm, AOD_531nm, AOD_510nm, AOD_500nm, AOD_490nm, AOD_443nm, AOD_440nm, AOD_412nm, AOD_400nm, AOD_380nm, AOD_340nm
FROM cleaned

), long AS (
  SELECT src_seq, batch_no, AERONET_Site, Date, Time, Particle_type, Precipitable_Water, Angstrom_Exponent,
         Latitude, Longitude, Elevation,
         CAST(regexp_extract(band, '[0-9]+') AS DOUBLE) AS Wavelength_nm,
         CASE WHEN v < 0 THEN 0.0 ELSE v END AS AOD_Value
  FROM (UNPIVOT typed ON AOD_1640nm, AOD_1020nm, AOD_870nm, AOD_865nm, AOD_779nm, AOD_675nm, AOD_667nm, AOD_620nm, AOD_560nm, AOD_555nm, AOD_551nm, AOD_532nm, AOD_531nm, AOD_510nm, AOD_500nm, AOD_490nm, AOD_443nm, AOD_440nm, AOD_412nm, AOD_400nm, AOD_380nm, AOD_340nm INTO NAME band VALUE v)
  WHERE v IS NOT NULL
), dates AS (
  SELECT Date, row_number() OVER (ORDER BY min(batch_no), Date NULLS LAST) AS id_date
  FROM long GROUP BY Date
)
SELECT strftime(l.Date, '%Y-%m') AS period,
       CASE WHEN lower(l.Particle_type) LIKE '%fine%' THEN 'Fine'
            WHEN lower(l.Particle_type) LIKE '%coarse%' THEN 'Coarse' ELSE 'Other' END AS Particle_group,
       avg(l.AOD_Value) AS mean_aod,
       count(*) AS n_facts
FROM long l
WHERE l.Date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
