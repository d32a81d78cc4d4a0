"""Entity resolution for brands, installers, people and vehicles."""
