"""Reading landed inputs and writing outputs."""
