"""Declared schemas of the tables the jobs read.

Every job reads its input with one of these schemas instead of inferring
types, so a changed upstream file fails loudly at the scan rather than
silently changing a column type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampType()
_NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CASE_REPORTS = _struct(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("report_date", _DATE),
    ("population", _D), ("new_cases", _D), ("total_cases", _D),
    ("new_deaths", _S), ("total_deaths", _S),
)

VACCINATION_REPORTS = _struct(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("report_date", _DATE),
    ("new_tests", _S), ("new_vaccinations", _S),
)

PROPERTY_SALES = _struct(
    ("unique_id", _L), ("parcel_id", _S), ("land_use", _S), ("property_address", _S),
    ("sale_date", _NTZ), ("sale_price", _D), ("legal_reference", _S), ("sold_as_vacant", _S),
    ("owner_name", _S), ("owner_address", _S), ("acreage", _D), ("tax_district", _S),
    ("land_value", _D), ("building_value", _D), ("total_value", _D),
    ("year_built", _L), ("bedrooms", _L), ("full_bath", _L), ("half_bath", _L),
)

FILMS = _struct(
    ("name", _S), ("rating", _S), ("genre", _S), ("year", _L), ("released", _S),
    ("score", _D), ("votes", _D), ("director", _S), ("writer", _S), ("star", _S),
    ("country", _S), ("budget", _D), ("gross", _D), ("company", _S), ("runtime", _D),
)

# The 45 survey options in the order the ballot form lists them.
BALLOT_OPTIONS = (
    "power_grid", "robotics", "machine_vision", "signal_processing", "embedded_systems",
    "control_theory", "renewables", "battery_tech", "wireless", "antenna_design", "vlsi",
    "photonics", "biomedical", "acoustics", "data_mining", "networks", "security",
    "compilers", "databases", "graphics", "hci", "cloud", "quantum", "materials",
    "mechatronics", "aerospace", "automotive", "hydrology", "geotech", "structures",
    "transport", "urban_design", "ethics", "entrepreneurship", "finance", "supply_chain",
    "manufacturing", "nanotech", "optics", "sensors", "drones", "smart_home", "wearables",
    "game_design", "education",
)

BALLOTS = _struct(
    ("respondent_id", _L), ("form", _S), ("submitted_at", _NTZ),
    *[(o, _S) for o in BALLOT_OPTIONS],
)

# The 105 fields of a cable test record, in worksheet order.
CABLE_TEST_FIELDS = (
    "entry", "project", "bundle_id", "overall_task", "task", "sample_id",
    "results_pass_dnms_ums", "failing_condition", "unusual_condition", "date_received",
    "testing_completed", "customer", "manufacturer", "ctr_wo_so", "date_of_manufacture",
    "cable_description", "footage", "samples", "sampling_rate", "total_reels", "tested_by",
    "measurements_verified_by", "reviewed_by", "correct_markings", "jacket_defects",
    "conductor_od_min", "conductor_od_max", "conductor_od_point_3", "conductor_od_average",
    "conductor_od_min_limit", "conductor_od_max_limit", "overall_od_min", "overall_od_max",
    "overall_od_point_3", "overall_od_average", "overall_od_min_limit", "overall_od_max_limit",
    "shield_cylindrical", "conductor_shield_thickness_min",
    "conductor_shield_thickness_min_limit", "xlpe_min_thickness", "xlpe_max_thickness",
    "xlpe_thickness_min_limit", "ratio_of_total_thickness", "tracking_cover_min_thickness",
    "tracking_cover_max_thickness", "tracking_thickness_min_limit", "xlpe_tracking_min",
    "xlpe_tracking_max", "xlpe_tracking_min_limit", "check_with_layers_min",
    "check_with_layers_max", "check_with_layers_concentricity", "f1", "f2",
    "check_with_layers_tracking_eccentricity", "covering_thickness_min_limit",
    "tracking_eccentricity", "xlpe_concentricity", "tracking_concentricity",
    "icea_covering_concentricity", "retest_covering_concentricity_sw_method", "dry_mass",
    "apparent_mass", "density", "length_in", "mass_lbs", "mass_lbs_per_1000ft",
    "tracking_covering_thickness_mm_a", "tracking_covering_thickness_mm_b",
    "tracking_covering_thickness_mm_c", "tracking_stress_weight_g_a",
    "tracking_stress_weight_g_b", "tracking_stress_weight_g_c",
    "tracking_layer_elongation_pct_a", "tracking_layer_elongation_pct_b",
    "tracking_layer_elongation_pct_c", "tracking_layer_elongation_ums_limit",
    "tracking_layer_elongation_dnms_limit", "tracking_set_pct_a", "tracking_set_pct_b",
    "tracking_set_pct_c", "tracking_elongation_pct_average", "tracking_set_pct_average",
    "xlpe_covering_thickness_mm_a", "xlpe_covering_thickness_mm_b",
    "xlpe_covering_thickness_mm_c", "xlpe_stress_weight_g_a", "xlpe_stress_weight_g_b",
    "xlpe_stress_weight_g_c", "xlpe_layer_elongation_pct_a", "xlpe_layer_elongation_pct_b",
    "xlpe_layer_elongation_pct_c", "xlpe_layer_elongation_ums_limit",
    "xlpe_layer_elongation_dnms_limit", "xlpe_set_pct_a", "xlpe_set_pct_b", "xlpe_set_pct_c",
    "xlpe_elongation_pct_average", "xlpe_set_pct_average", "xlpe_contamination",
    "tracking_contamination", "semicon_circular", "retest", "comments",
)

# As entered, every cell is text except the record number.
CABLE_TESTS = _struct(*[(f, _L if f == "entry" else _S) for f in CABLE_TEST_FIELDS])

CABLE_LIMITS = (
    "conductor_od_min", "conductor_od_max", "overall_od_min", "overall_od_max", "shield_min",
    "covering_min", "xlpe_min", "tracking_min", "xlpe_tracking_min", "tracking_elong_ums",
    "tracking_elong_dnms", "xlpe_elong_ums", "xlpe_elong_dnms",
)

CABLE_SPECS = _struct(
    ("spec_id", _L), ("cable_description", _S), ("customer", _S),
    *[(c, _D) for c in CABLE_LIMITS],
)

REPORT_LOG = _struct(
    ("report_id", _S), ("written_at", _TS), ("written_by", _S), ("file_name", _S),
)

COST_SCENARIOS = _struct(
    ("scenario_id", _L), ("asset_group", _S), ("cost_ratio", _D), ("reject_rate", _D),
    ("accept_rate", _D), ("candidates", _D), ("mean_length", _D), ("unit_cost", _D),
    ("replacement_share", T.ArrayType(_D)), ("discount_rate", _D), ("outage", _D),
    ("reliability", _D), ("failure_pct", T.ArrayType(_D)),
)

SONAR_READINGS = _struct(
    ("device_id", _L), ("seq", _L), ("ts", _TS), ("received_at", _TS),
    ("echo_start", _TS), ("echo_stop", _TS),
)

LIGHT_CHANNELS = ("north", "sw", "ne", "se", "nw", "south", "head")

LIGHT_READINGS = _struct(
    ("device_id", _L), ("seq", _L), ("ts", _TS), ("phase", _S), ("alt", _I), ("az", _I),
    *[(c, _I) for c in LIGHT_CHANNELS],
)

ROBOT_POSES = _struct(
    ("device_id", _L), ("seq", _L), ("ts", _TS), ("x", _I), ("y", _I), ("heading", _I),
    ("target", _I), ("velocity", _I), ("battery", _I),
)

TABLES: dict[str, T.StructType] = {
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "property_sales": PROPERTY_SALES,
    "films": FILMS,
    "ballots": BALLOTS,
    "cable_tests": CABLE_TESTS,
    "cable_specs": CABLE_SPECS,
    "report_log": REPORT_LOG,
    "cost_scenarios": COST_SCENARIOS,
    "sonar_readings": SONAR_READINGS,
    "light_readings": LIGHT_READINGS,
    "robot_poses": ROBOT_POSES,
}
