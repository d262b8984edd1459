"""Dashboard and BI report datasets built from the marts."""
