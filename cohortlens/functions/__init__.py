"""Column functions: cell texts, classification rules, day-first dates, ratios."""
