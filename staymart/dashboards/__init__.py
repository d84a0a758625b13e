"""Summary tables for the product dashboard. Rates are computed as ratios of totals, never as averages of rates."""
