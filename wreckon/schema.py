"""Names and columns of the six record tables. Every column is a nullable string."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

COLUMNS = {
    "units": """
        crash_id unit_nbr unit_desc_id veh_parked_fl veh_hnr_fl veh_lic_state_id vin
        veh_mod_year veh_color_id veh_make_id veh_mod_id veh_body_styl_id emer_respndr_fl
        ownr_zip fin_resp_proof_id fin_resp_type_id
        veh_dmag_area_1_id veh_dmag_scl_1_id force_dir_1_id
        veh_dmag_area_2_id veh_dmag_scl_2_id force_dir_2_id
        veh_inventoried_fl veh_transp_name veh_transp_dest
        contrib_factr_1_id contrib_factr_2_id contrib_factr_p1_id
        veh_trvl_dir_id first_harm_evt_inv_id
        incap_injry_cnt nonincap_injry_cnt poss_injry_cnt non_injry_cnt unkn_injry_cnt
        tot_injry_cnt death_cnt
    """.split(),
    "persons": """
        crash_id unit_nbr prsn_nbr prsn_type_id prsn_injry_sev_id prsn_age prsn_ethnicity_id
        prsn_gndr_id prsn_rest_id prsn_airbag_id prsn_bac_test_rslt tot_injry_cnt death_cnt
        drvr_lic_type_id drvr_lic_state_id drvr_lic_cls_id drvr_zip
    """.split(),
    "charges": ["crash_id", "unit_nbr", "prsn_nbr", "charge", "citation_nbr"],
    "damages": ["crash_id", "damaged_property"],
    "endorsements": ["crash_id", "unit_nbr", "drvr_lic_endors_id"],
    "restrictions": ["crash_id", "unit_nbr", "drvr_lic_restric_id"],
}

TABLES = list(COLUMNS)

# Columns required by the thirteen analyses. A table missing any of them is rejected on load.
ANALYSIS_COLUMNS = {
    "units": """
        crash_id veh_lic_state_id veh_color_id veh_make_id veh_body_styl_id fin_resp_type_id
        veh_dmag_scl_1_id veh_dmag_scl_2_id contrib_factr_1_id contrib_factr_2_id
        tot_injry_cnt death_cnt
    """.split(),
    "persons": """
        crash_id prsn_type_id prsn_ethnicity_id prsn_gndr_id prsn_airbag_id death_cnt
        drvr_lic_type_id drvr_lic_state_id drvr_zip
    """.split(),
    "charges": ["crash_id", "charge"],
    "damages": ["crash_id", "damaged_property"],
    "endorsements": [],
    "restrictions": [],
}

# Path of each table's CSV file within a ZIP archive.
ARCHIVE_MEMBERS = {
    "units": "Data/Units_use.csv",
    "persons": "Data/Primary_Person_use.csv",
    "charges": "Data/Charges_use.csv",
    "damages": "Data/Damages_use.csv",
    "endorsements": "Data/Endorse_use.csv",
    "restrictions": "Data/Restrict_use.csv",
}

# A unit is a vehicle, trailer, cyclist or pedestrian in one crash.
UNIT_KEY = ["crash_id", "unit_nbr"]
# Natural keys of the wide tables. They are not enforced, so values may be duplicated or null.
RECORD_KEYS = {"units": UNIT_KEY, "persons": [*UNIT_KEY, "prsn_nbr"]}

FACTOR_COLUMNS = ["contrib_factr_1_id", "contrib_factr_2_id"]
ALL_FACTOR_COLUMNS = [*FACTOR_COLUMNS, "contrib_factr_p1_id"]


def build_string_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(column, StringType()) for column in columns])
