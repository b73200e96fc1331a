"""Jobs that build, materialize and validate the models in dependency order."""
