"""Statistical views: outliers, fitted models, forecasts and suggestions."""
