"""Default plant parameters and broker topic for the built-in jobs."""

SLUDGE_FLOW = "PV05_MisuratorePortataFanghi"
POLYMER_FLOW = "PV06_MisuratorePortataPoly"
POLYMER_CONCENTRATION = "PV35_ConcentrazionePoly"

# Operator-controlled settings: screw speed, drum speed, polymer flow, sludge flow and polymer concentration.
SETTINGS = (
    "PV02_GiriMinutoCoclea",
    "PV01_GiriMinutoTamburo",
    POLYMER_FLOW,
    SLUDGE_FLOW,
    POLYMER_CONCENTRATION,
)

# Prediction target: the turbidity of the clarified outflow.
TURBIDITY = "PV16_TorbiditàChiarificato"

# An operating state consists of the five settings and the resulting turbidity.
OPERATING_STATE = (*SETTINGS, TURBIDITY)

MACHINE_TOPIC = "dati_macchina"
