"""Local price models: training data, fitting, validation and prediction."""
