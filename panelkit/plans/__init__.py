"""The municipal education and finance study, built from panelkit operators."""
