"""A PySpark data warehouse for a business that installs trackers in its members' vehicles."""
