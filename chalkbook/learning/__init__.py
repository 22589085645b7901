"""Machine learning models trained across all athletes. Predictive models train on data up to a cutoff date."""
