"""Analytics for athletes, coaches and gyms, built on the core models."""
