SELECT licenseplate FROM violations
