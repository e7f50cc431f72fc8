"""Product groups, code maps and default thresholds shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Sentinel the source systems write for an unknown customer.
UNKNOWN_CUSTOMER = "-"

# Output group codes of the product groups, as the result tables store them.
GROUP_CODES = {
    "INOUT": "01",  # checking
    "BIND": "02",  # time deposit
    "SAVE": "03",  # instalment savings
    "FUND": "04",  # fund
    "FRACT": "05",  # foreign currency
    "IRP": "06",  # retirement pension
    "INSU": "07",  # insurance
    "SIN": "08",  # unsecured loan
    "DAM": "09",  # secured loan
    "CAD": "10",  # card
}

# Registration label codes of group_membership and the output group code each
# maps to; codes 4 and 5 are both unsecured loans.
LABEL_TO_GROUP_CODE = {
    1: "01",
    2: "02",
    3: "03",
    4: "08",
    5: "08",
    6: "09",
    7: "04",
    8: "05",
    9: "10",
    10: "06",
    11: "07",
}

# The ten output group codes in order.
ALL_GROUP_CODES = ["01", "02", "03", "04", "05", "06", "07", "08", "09", "10"]

# Method codes of the recommendation result tables.
METHOD_PROPENSITY = "01"
METHOD_CF = "02"

# Placeholder product number of CF result rows.
CF_PRODUCT_NO = "11111111"

# Substrings whose products are excluded from recommendation by group:
# housing subscription, housing, mortgage.
EXCLUDE_HOUSING_SUBSCRIPTION = "주택청약"
EXCLUDE_HOUSING = "주택"
EXCLUDE_MORTGAGE = "주택담보대출"


@dataclass(frozen=True)
class GroupRule:
    """How one collaborative-filtering product group selects its holdings."""

    group: str
    source: str  # bank_accounts, cards, policies or funds
    min_support: int
    exclude: str | None


# Support thresholds are strict lower bounds on per-product support.
CF_GROUPS = [
    GroupRule("INOUT", "bank_accounts", 200, EXCLUDE_HOUSING_SUBSCRIPTION),
    GroupRule("BIND", "bank_accounts", 200, EXCLUDE_HOUSING_SUBSCRIPTION),
    GroupRule("SAVE", "bank_accounts", 200, EXCLUDE_HOUSING_SUBSCRIPTION),
    GroupRule("SIN", "bank_accounts", 100, EXCLUDE_HOUSING),
    GroupRule("DAM", "bank_accounts", 100, EXCLUDE_MORTGAGE),
    GroupRule("FRACT", "bank_accounts", 100, None),
    GroupRule("CAD", "cards", 800, None),
    GroupRule("INSU", "policies", 500, None),
    GroupRule("FUND", "funds", 50, None),
]

CF_GROUP_NAMES = [g.group for g in CF_GROUPS]

# Account codes of the deposit groups and the loan code ranges [lo, hi).
DEPOSIT_CODES = {"INOUT": 1001, "BIND": 1002, "SAVE": 1003}
LOAN_RANGES = {"SIN": (3000, 3200), "DAM": (3200, 4000)}

# Retail fund kinds that count as the FUND group.
RETAIL_FUND_CODES = [413, 414, 415]

# Institution merged into another before the product catalogue is built.
INSTITUTION_ALIASES = {"B113": "B101"}

# CF neighbourhood size (excluding the product itself) and score cut-off.
CF_NEIGHBORS = 10
CF_SCORE_CUTOFF = 0.99

# Page categories: home is dropped; these six are other in meaning.
HOME_CATEGORY = "홈"
OTHER_CATEGORY = "기타"
OTHER_CATEGORY_ALIASES = ["데이터설정", "데이터 설정", "데이터·설정", "서비스 가입", "긴급공지 안내", "공통"]
# Codes of the favourite page category: spending, assets, plan, other.
CATEGORY_CODES = {"소비": 1, "자산": 2, "플랜": 3, "기타": 4}

# Defaults of the daily runs.
DEFAULT_AS_OF = "2027-01-01"
DEFAULT_RUN_TS = "2027-01-01 09:30"

# Segmentation defaults.
KMEANS_K = 5
KMEANS_SEED = 777
KMEANS_MAX_ITER = 10000
KMEANS_TOL = 1e-4

# Popularity defaults: the checking code, top-n and period weights.
POPULARITY_CODE = 1001
POPULARITY_TOP_N = 3
POPULARITY_WEIGHT_ALL = 3.0
POPULARITY_WEIGHT_RECENT = 7.0
POPULARITY_RECENT_MONTHS = 3

# Propensity defaults.
PROPENSITY_SEED = 915
PROPENSITY_TEST_SHARE = 0.2
PROPENSITY_MAX_TREES = 999
PROPENSITY_PATIENCE = 20

# The 21 customer features in table order.
FEATURE_COLUMNS = [
    "su_cnt",
    "su_aset",
    "irp_cnt",
    "irp_aset",
    "insu_cnt",
    "insu_aset",
    "fund_cnt",
    "fund_aset",
    "fract_cnt",
    "fract_aset",
    "sex",
    "age",
    "region",
    "max_loan",
    "avg_loan",
    "prepay_aset",
    "cad_loan",
    "cad_cnt",
    "cad_aset",
    "app_sess_cnt",
    "app_most_page",
]
