"""Column roles of the hourly observation table and the panel keys.

The jobs work on any entity x time x measures table; these lists are the
intensive-care preset.  Every operator takes the lists it needs as
arguments with these as defaults, and skips names the table lacks.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven bedside vital signs, in the order the features use them.
VITALS = ["HR", "O2Sat", "Temp", "SBP", "MAP", "DBP", "Resp"]

# The 27 laboratory measures.
LABS = [
    "BaseExcess", "HCO3", "FiO2", "pH", "PaCO2", "SaO2", "AST", "BUN",
    "Alkalinephos", "Calcium", "Chloride", "Creatinine", "Glucose", "Lactate",
    "Magnesium", "Phosphate", "Potassium", "Bilirubin_total", "Hct", "Hgb",
    "PTT", "WBC", "Platelets", "EtCO2", "Bilirubin_direct", "TroponinI",
    "Fibrinogen",
]

# Labs that drive the key-lab missingness counts.
KEY_LABS = ["Lactate", "WBC", "Creatinine", "BUN", "Platelets", "Glucose",
            "pH", "PaCO2", "HCO3", "Hgb", "Hct"]

DEMOGRAPHICS = ["Age", "Gender", "Unit1", "Unit2", "HospAdmTime"]

# Vitals and labs that get a was-missing indicator before any fill.
WATCHED = ["Lactate", "WBC", "Creatinine", "Platelets", "BUN", "Glucose",
           "pH", "PaCO2", "Temp", "SBP", "MAP", "HR", "Resp", "O2Sat"]

# Labs that get an availability flag.
AVAILABILITY_LABS = ["Lactate", "WBC", "Creatinine", "Platelets"]

# Columns of the small demo model and of single-row prediction requests.
DEMO_FEATURES = VITALS + ["Age", "Gender", "BUN", "Glucose", "Creatinine",
                          "Hct", "Hgb"]

MEASURES = VITALS + LABS

# Fallback names for the entity key, tried in this order after the
# configured one.
ENTITY_FALLBACKS = ["Unnamed: 0", "patient_id", "PatientID", "id"]

# Lag offsets (rows) and rolling window lengths (rows) of the temporal features.
LAGS = [1, 3, 6]
ROLLING = [6, 12, 24]


@dataclass(frozen=True)
class Panel:
    """Names the key columns of a per-entity time series table.

    Rows of one entity are ordered by ``time`` and then by ``tiebreak``
    (a stray export index that makes the order total).
    """

    entity: str = "Patient_ID"
    time: str = "ICULOS"
    tiebreak: str | None = "csv_index"
    label: str = "SepsisLabel"
    hour: str = "Hour"

    @property
    def order(self) -> list[str]:
        return [self.time] + ([self.tiebreak] if self.tiebreak else [])

    @property
    def id_cols(self) -> list[str]:
        return [self.entity] + self.order

    @property
    def non_features(self) -> list[str]:
        """Columns that are never model inputs: index, entity, times, label."""
        out = [self.tiebreak, self.entity, self.time, self.hour, self.label]
        return [c for c in out if c]


ICU = Panel()
