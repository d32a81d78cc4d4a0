"""The star schema: four dimensions and the installation fact table."""
