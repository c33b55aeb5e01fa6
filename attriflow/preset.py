"""The attrition preset: column names, band edges and model settings in one place.

Operators take column names as arguments; the jobs in :mod:`attriflow.plans` pass these.
"""

KEY = "EmployeeNumber"
TARGET = "Attrition"
LABEL = "attrition_label"
POSITIVE = "Yes"

# Columns carried by every employee row that hold no information for a model.
CONSTANT_COLUMNS = ("EmployeeCount", "StandardHours", "Over18")

# Climate-survey answers, in the order the survey export lists them.
SURVEY_ANSWERS = (
    "Engagement",
    "Satisfaction",
    "WorkLifeBalanceSurvey",
    "ManagerRelationship",
    "RemoteWorkSatisfaction",
)
SURVEY_PREFIX = "survey_"
SURVEY_COLUMNS = tuple(SURVEY_PREFIX + a for a in SURVEY_ANSWERS)

# Yearly income bands: edges in currency units, labels use an en dash (U+2013).
INCOME_EDGES = (40000, 60000, 80000, 100000)
INCOME_LABELS = ("<40k", "40–60k", "60–80k", "80–100k", ">=100k")

# Tenure bands on YearsAtCompany.
TENURE_EDGES = (2, 5, 10)
TENURE_LABELS = ("0–2", "2–5", "5–10", ">=10")

# Risk bands on the predicted probability.
RISK_EDGES = (0.3, 0.6)
RISK_LABELS = ("low", "medium", "high")

# Quality gate defaults.
MAX_MISSING_FRACTION = 0.25
TARGET_DOMAIN = ("Yes", "No")
QUALITY_HINTS = (
    "Rows without a key never meet their survey answers; ask the HR system for their numbers.",
    "Of rows that repeat a key the feature build keeps the last; hr_version_conflicts shows what differs.",
    "Compare a column's missing share with earlier exports before raising the limit.",
    "attrition_value_audit lists the target values that stand for neither leaving nor staying.",
)

# Columns the correlation profile looks at, label first.
CORRELATION_COLUMNS = (
    "attrition_label",
    "MonthlyIncome",
    "TotalWorkingYears",
    "YearsAtCompany",
    "YearsInCurrentRole",
    "JobSatisfaction",
    "WorkLifeBalance",
    "survey_Engagement",
    "survey_Satisfaction",
)

# The 16-column serving table: (source column in the feature table, target name, type).
FEATURE_DIMENSION = (
    ("EmployeeNumber", "employee_number", "int"),
    ("Department", "department", "string"),
    ("JobRole", "jobrole", "string"),
    ("Gender", "gender", "string"),
    ("Age", "age", "int"),
    ("MonthlyIncome", "monthlyincome", "double"),
    ("YearsAtCompany", "yearsatcompany", "int"),
    ("OverTime", "overtime", "string"),
    ("survey_Engagement", "survey_engagement", "int"),
    ("survey_Satisfaction", "survey_satisfaction", "int"),
    ("survey_WorkLifeBalanceSurvey", "survey_worklifebalancesurvey", "int"),
    ("survey_ManagerRelationship", "survey_managerrelationship", "int"),
    ("survey_RemoteWorkSatisfaction", "survey_remoteworksatisfaction", "int"),
    ("overtime_flag", "overtime_flag", "int"),
    ("income_yearly", "income_yearly", "double"),
    ("tenure_ratio", "tenure_ratio", "double"),
)

# Model settings.
SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
LOGISTIC_C = 1.0
# Labelled rows that a forest learns from, at most: its trees are held on Spark's driver.
FOREST_CV_ROWS = 2500
FOREST_TREES_CV = 300
FOREST_TREES_HOLDOUT = 400
MLP_HIDDEN = (64, 32)
MLP_MAX_EPOCHS = 120
DEFAULT_THRESHOLD = 0.5
# How many needless retention talks cost as much as one missed leaver.
COST_RATIOS = (1, 2, 5, 10, 20)
RECALL_TARGET = 0.8
