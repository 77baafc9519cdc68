"""Native column builders: stamp parsing and reading features."""
