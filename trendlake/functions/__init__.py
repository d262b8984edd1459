"""JVM-native column expressions that return null for invalid input and are independent of the session time zone."""
