SELECT property_id, address AS property_address, borough, neighborhood, asset_type,
       property_manager_name
FROM base_properties LEFT JOIN property_managers USING (property_manager_id)
