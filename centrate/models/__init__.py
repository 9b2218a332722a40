"""Training, scoring, evaluation and persistence for scalers and for linear and neural regression models."""
