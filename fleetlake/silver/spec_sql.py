"""DuckDB SQL reference implementation of the star schema, used for expected results in tests."""

from fleetlake.sources.spec_sql import LIST_PRICE, RAW

_VEHICLE_COLUMNS = """
    md5(placa) AS id_veiculo, placa, chassi,
    CASE WHEN marca NOT IN ('OUTROS', 'IMP/OUTROS') THEN marca
         ELSE coalesce((SELECT first(brand ORDER BY length(keyword) DESC, brand)
                        FROM dictionary WHERE contains(model_token, keyword)), 'OUTROS') END AS marca,
    modelo, ano_fabricacao, valor_fipe, linha_veiculo"""

_MEASURES = f"""
    c.data_contrato, c.status_contrato, {LIST_PRICE} AS valor_instalacao,
    coalesce(s.data_envio, if(s.status_envio = 'N/A', s.data_instalacao, NULL)) AS data_envio,
    coalesce(s.data_entrega, if(s.status_envio = 'N/A', s.data_instalacao, NULL)) AS data_entrega,
    coalesce(s.data_instalacao, if(contains(s.status_instalacao, 'JÁ POSSUI'), c.data_contrato, NULL))
        AS data_instalacao,
    s.status_envio, s.status_instalacao, s.termo_assinado,
    coalesce(i.cidade_base, s.cidade) AS cidade_entrega, coalesce(i.uf, s.uf) AS uf_entrega"""

STAR_VIEWS = f""", dim_installers AS (
    SELECT DISTINCT ON (nome_instalador, cidade_base)
           md5(nome_instalador) AS id_instalador, * EXCLUDE (recency, ingested_at, raw_name, atende_leves)
    FROM installer_rows WHERE raw_name IS NOT NULL ORDER BY raw_name, recency DESC
), dim_members AS (
    SELECT DISTINCT ON (cpf) md5(cpf) AS id_associado, nome_associado, cpf, dt_nascimento, telefone, email, uf, cidade
    FROM contract_rows ORDER BY recency DESC
), dim_vehicles AS (
    SELECT {_VEHICLE_COLUMNS}
    FROM (SELECT DISTINCT ON (raw_cpf) * FROM contract_rows WHERE placa IS NOT NULL ORDER BY recency DESC)
), vehicles_by_plate AS (
    SELECT {_VEHICLE_COLUMNS} FROM contracts
), dim_devices AS (
    SELECT md5(imei) AS id_dispositivo, imei, last(empresa ORDER BY recency) AS empresa,
           min(ingested_at) AS data_primeira_aparicao
    FROM log_rows WHERE raw_imei <> '' GROUP BY imei
), facts AS (
    SELECT md5(c.placa || md5(c.cpf)) AS id_instalacao, md5(c.cpf) AS id_associado, md5(c.placa) AS id_veiculo,
           md5(s.imei) AS id_dispositivo, i.id_instalador, {_MEASURES}, c.ingested_at
    FROM (SELECT DISTINCT ON (raw_placa) * EXCLUDE (linha_veiculo) FROM contract_rows ORDER BY recency DESC) c
    LEFT JOIN (SELECT DISTINCT ON (raw_placa) * FROM log_rows ORDER BY recency DESC) s ON s.placa = c.placa
    LEFT JOIN dim_vehicles v ON v.placa = c.placa
    LEFT JOIN dim_installers i USING (nome_instalador)
), facts_by_plate AS (
    SELECT placa, md5(c.cpf) AS id_associado, md5(s.imei) AS id_dispositivo, md5(i.nome_instalador) AS id_instalador,
           c.linha_veiculo, {_MEASURES}
    FROM contracts c LEFT JOIN shipments s USING (placa) LEFT JOIN installers i USING (nome_instalador)
)"""

STAR = RAW + STAR_VIEWS

INSTALLER_DIMENSION = f"{STAR} SELECT * FROM dim_installers"
MEMBER_DIMENSION = f"{STAR} SELECT * FROM dim_members"
VEHICLE_DIMENSION = f"{STAR} SELECT * FROM dim_vehicles"
VEHICLES_BY_PLATE = f"{STAR} SELECT * FROM vehicles_by_plate"
DEVICE_DIMENSION = f"{STAR} SELECT * FROM dim_devices"
INSTALLATIONS = f"{STAR} SELECT * FROM facts"
INSTALLATIONS_BY_PLATE = f"{STAR} SELECT * FROM facts_by_plate"
